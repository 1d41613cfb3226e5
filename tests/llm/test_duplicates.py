import random
from collections import Counter

import pyarrow as pa

from churnwise.llm import block_names, repeated_passages, simhash
from churnwise.llm.components import connected_components
from churnwise.llm.suffix_array import suffix_array


def test_equal_texts_are_one_group(odd_docs):
    rows = {(r.doc_id, r.text_sha256): r for r in block_names.exact_duplicates(odd_docs).collect()}
    assert len(rows) == 12  # the repeated row counts once
    by_size = sorted(r.group_size for r in rows.values())
    assert by_size == [1] * 5 + [2] * 4 + [3] * 3
    assert {r.keep_id for r in rows.values() if r.group_size == 3} == {2}
    kept = block_names.drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == 8
    assert kept.where("text = 'the same words here'").first().doc_id == 4


def test_blocks_are_named_over_several_levels(spark):
    texts = ["a" * 40, "a" * 40, "a" * 39 + "b", "b" + "a" * 39, "a" * 41, "a" * 8]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    named = block_names.document_names(docs, block_bytes=8).collect()
    assert len(named) == 6 and len({(r.n_blocks, r.name) for r in named}) == 5


def test_near_duplicates_match_all_pairs(spark, odd_docs):
    chance = random.Random(4)
    base = [chance.getrandbits(64) for _ in range(40)]
    prints = {b ^ sum(1 << chance.randrange(64) for _ in range(chance.randrange(4))) & (2**64 - 1) for b in base for _ in range(5)}
    signed = sorted(p - 2**64 if p >= 2**63 else p for p in prints)
    found = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= 2}
    assert {(r.a, r.b) for r in found} == expected
    groups = simhash.near_duplicates(odd_docs).collect()
    assert len(groups) == odd_docs.count()
    assert {r.component_id for r in groups if r.fingerprint == 0} == {1}


def test_unlike_texts_with_null_or_equal_ids_all_stay(spark):
    texts = [(None, "red apples fall in autumn"), (None, "seven ships left the harbour"), (None, "no one reads old maps"), (None, "no one reads old maps"),
             (1, "a violin needs four strings"), (1, "glaciers carve wide valleys"), (2, "glaciers carve wide valleys")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = sorted(((r.doc_id or 0, r.text) for r in simhash.drop_near_duplicates(docs).collect()))
    assert kept == sorted({(i or 0, t) for i, t in texts if i != 2})


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 60)], "a long, b long")
    assert {(r.node, r.component) for r in connected_components(links).collect()} == {(i, 0) for i in range(31)} | {(50, 50), (60, 50)}


def test_suffix_array_is_sorted():
    chance = random.Random(1)
    for _ in range(500):
        symbols = [chance.randrange(3) for _ in range(chance.randrange(30))]
        assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_anchors_are_counted_in_short_stretches_of_text():
    chance = random.Random(3)
    texts = ["".join(chance.choice("abcdef ") for _ in range(2_000)) for _ in range(300)]
    batch = pa.RecordBatch.from_arrays([pa.array([t.encode() for t in texts + texts[:9]], pa.binary())], ["body"])
    found, alone = Counter(), Counter()
    stretches = list(repeated_passages._anchors(iter([batch])))
    for one in stretches:
        found.update(dict(zip(*one.to_pydict().values())))
    for i in range(batch.num_rows):
        for one in repeated_passages._anchors(iter([batch.slice(i, 1)])):
            alone.update(dict(zip(*one.to_pydict().values())))
    assert len(stretches) > 1 and found == alone


def test_repeated_passages_match_every_window(spark, odd_docs, no_docs):
    chance = random.Random(9)
    passage = "".join(chance.choice("abcdef ") for _ in range(600))
    texts = ["x" * 450, passage, "y" + passage[50:400] + "z", passage[300:499], passage[300:500], "q" * 199, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    windows = [t[i:i + 200] for t in texts if t for i in range(len(t) - 199)]
    for row in repeated_passages.remove_repeated(docs).collect():
        text = texts[row.doc_id] or ""
        covered = {j for i in range(len(text) - 199) if windows.count(text[i:i + 200]) > 1 for j in range(i, i + 200)}
        assert row.n_removed == len(covered) and row.n_bytes == len(text)
    assert repeated_passages.remove_repeated(odd_docs).count() == odd_docs.count()
    assert repeated_passages.remove_repeated(no_docs).count() == 0
    assert block_names.exact_duplicates(no_docs).count() == 0 and simhash.near_duplicates(no_docs).count() == 0
