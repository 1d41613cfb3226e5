import random
import re

import pytest
from pyspark.sql import functions as F

from churnwise.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def _targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2):
    """Hand out the total by weight, again and again, until no source is above its limit."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed, left = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in fixed]
        level = left / sum(weight[s] for s in open_) if open_ else 0
        above = [s for s in open_ if weight[s] * level > most * sizes[s]]
        if not above:
            return fixed | {s: weight[s] * level for s in open_}
        for s in above:
            fixed[s] = most * sizes[s]
            left -= fixed[s]


@pytest.fixture(scope="module")
def docs(spark):
    """Made up for the test: a source with most rows, a null source, long, empty and null texts, equal texts, odd white space."""
    chance = random.Random(5)
    rows = [(i, " ".join(["w"] * chance.choice([0, 1, 5, 40, 300])), chance.choice(["big"] * 8 + ["a", "b", "é", "Z", "", None]), "x") for i in range(3000)]
    rows += [(5000, "long word \x0b next\n" * 9000, "a", "x"), (5001, None, "b", "x"), (5002, None, "only nulls", "x"), rows[0]]
    return spark.createDataFrame(rows, SCHEMA)


def test_sources_come_near_their_targets(docs):
    found = mixing.mix(docs).collect()
    texts = docs.collect()
    assert len(found) == len(texts)
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted((r.doc_id, r.size) for r in found) == sorted((r.doc_id, count(r.text)) for r in texts)
    sizes = {}
    for r in texts:
        sizes[r.source] = sizes.get(r.source, 0) + count(r.text)
    targets = _targets(sizes)
    for source in sizes:
        rows = [r for r in found if r.source == source]
        assert {r.source_size for r in rows} == {sizes[source]}
        assert all(r.target == pytest.approx(targets[source]) for r in rows)
        assert abs(sum(r.taken for r in rows) - targets[source]) <= mixing.STRETCH_WORDS
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    assert sum(r.taken for r in found) == round(1.5 * sum(sizes.values()))


def test_reruns_and_other_partitions_agree(docs):
    once, again = ({(r.doc_id, r.taken) for r in mixing.mix(d).collect()} for d in (docs, docs.repartition(13)))
    assert once == again


def test_schedule_keeps_the_weights_at_every_place(spark, docs):
    sizes = mixing.sized(docs)
    targets = mixing.source_targets(sizes)
    rows = mixing.schedule(mixing.queued(sizes, targets)).where("finish <= 0.5").groupBy("source").agg(F.sum("words").alias("words")).collect()
    half = {r.source: r.target / 2 for r in targets.collect()}
    assert all(abs(r.words - half[r.source]) <= mixing.STRETCH_WORDS for r in rows) and len(rows) == 7


def test_nothing_to_mix(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
    found = mixing.mix(spark.createDataFrame([(1, None, None, "x"), (2, " ", "a", "x")], SCHEMA)).collect()
    assert [(r.size, r.source_size, r.target, r.taken) for r in found] == [(0, 0, 0.0, 0)] * 2
