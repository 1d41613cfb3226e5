"""How the tokens of two tokenizers correspond, text by text and over a corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, the two are linked, and the text between two such places is a group of
tokens that stand for the same bytes.  How often a pair of ids is linked over
the corpus tells which tokens of one vocabulary stand for those of the other.

Equal texts are gathered first and encoded once; their links count as often as
the text occurs.  Texts are worked on in bundles of a few megabytes.  A bundle
holds each pair of ids once, so what is joined with the counts of the corpus is
pairs by bundle and not links by text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window, functions as F

from churnwise.llm.byte_bpe import token_bytes
from churnwise.llm.encoding import encoder_of, runs
from churnwise.llm.storage import written

BUNDLE_BYTES = 2 << 20
REMEMBERED = 250_000
_MEASURES = ("n_a", "n_b", "n_groups", "n_links")
_BUNDLE = ("bundle binary, digests array<binary>, " + ", ".join(f"{m} array<long>" for m in _MEASURES)
           + ", groups_sha256 array<string>, links array<int>, pairs array<long>, counts array<long>")


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> pa.Array:
    """The bytes of each piece: U+2581 is a space and <0xHH> the byte HH."""
    def of(i: int) -> bytes:
        name = model.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
    return pa.array([of(i) for i in range(model.get_piece_size())], pa.large_binary())


def _joined(table: pa.Array, ids: np.ndarray) -> memoryview:
    """The entries of ids one after the other."""
    taken = table.take(pa.array(ids))
    return memoryview(taken.buffers()[2]).cast("B")[:np.frombuffer(taken.buffers()[1], np.int64)[len(ids)]]


class Vocabularies:
    """Both tokenizers, the bytes of their tokens and how ids are written in a list of groups."""

    def __init__(self, a_file: str, b_file: str):
        self._a = encoder_of(a_file, True, REMEMBERED)
        self._b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        self._bytes = token_bytes(a_file), piece_bytes(self._b)
        self._lengths = [pc.binary_length(b).to_numpy() for b in self._bytes]
        most = max(map(len, self._bytes))
        # Each id with the sign that follows it: "," inside a list, "|" after the first and ";" after the second list of a group.
        self._written = pa.array([f"{i}{sign}" for sign in ",|;" for i in range(most)], pa.large_string())
        self._most = most

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        first = [np.frombuffer(ids, "<i4") for ids in self._a.ids([" " + t for t in texts])]
        return [(a, np.array(b, np.int32)) for a, b in zip(first, self._b.encode(texts, num_threads=1))]

    def same_bytes(self, text: str, a: np.ndarray, b: np.ndarray) -> bool:
        """Whether the tokens of both, joined, are a space and the text."""
        whole = b" " + text.encode()
        return all(_joined(table, ids) == whole for table, ids in zip(self._bytes, (a, b)))

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a and in b of the tokens that end at the same byte."""
        ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(self._lengths, (a, b))]
        cut = np.zeros((2, ends[0][-1] + 1), bool)
        cut[0, ends[0]] = cut[1, ends[1]] = True
        return np.flatnonzero(cut[1, ends[0]]), np.flatnonzero(cut[0, ends[1]])

    def listed(self, a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> memoryview:
        """The groups as text, like a1,a2|b1;a3|b2,b3"""
        ids = np.empty(len(a) + len(b), np.int64)
        sign_a, sign_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        sign_a[at_a], sign_b[at_b] = 1, 2
        group_a, group_b = np.cumsum(sign_a) - sign_a, (np.cumsum(sign_b) - sign_b) // 2
        ids[np.arange(len(a)) + np.concatenate([[0], at_b + 1])[group_a]] = a + sign_a * self._most
        ids[np.arange(len(b)) + (at_a + 1)[group_b]] = b + sign_b * self._most
        return _joined(self._written, ids)[:-1]


_vocabularies: dict[tuple[str, str], Vocabularies] = {}


def _vocabularies_of(a_file: str, b_file: str) -> Vocabularies:
    if (a_file, b_file) not in _vocabularies:
        _vocabularies[a_file, b_file] = Vocabularies(a_file, b_file)
    return _vocabularies[a_file, b_file]


def _bundles(a_file: str, b_file: str):
    """One row for each few megabytes of distinct texts: measures by text, links as places in the bundle's own list of pairs, and how often each pair is linked."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _vocabularies_of(a_file, b_file)
        for batch in batches:
            for first, texts in runs(batch.column("text"), BUNDLE_BYTES):
                copies = batch.column("copies").to_numpy()[first:first + len(texts)]
                measures, groups, linked = [], [], []
                for text, (a, b) in zip(texts, both.encode(texts)):
                    if not text or not both.same_bytes(text, a, b):
                        measures.append((0, 0, 0, 0))
                        groups.append("")
                        linked.append(np.zeros(0, np.int64))
                        continue
                    at_a, at_b = both.align(a, b)
                    measures.append((len(a), len(b), len(at_a), len(at_a)))
                    groups.append(hashlib.sha256(both.listed(a, b, at_a, at_b)).hexdigest())
                    linked.append(a[at_a].astype(np.int64) << 32 | b[at_b])
                pairs, links = np.unique(np.concatenate(linked), return_inverse=True)
                counts = np.bincount(links, np.repeat(copies, list(map(len, linked))), len(pairs)).astype(np.int64)
                digests = batch.column("digest")[first:first + len(texts)].to_pylist()
                values = [digests[0], digests, *map(list, zip(*measures)), groups, links.astype(np.int32), pairs, counts]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, KINDS)], list(NAMES))
    return of


NAMES = ("bundle", "digests", *_MEASURES, "groups_sha256", "links", "pairs", "counts")
KINDS = (pa.binary(), pa.list_(pa.binary()), *[pa.list_(pa.int64())] * 4, pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))


def pair_counts(bundles: DataFrame) -> DataFrame:
    """pair (first id in the upper, second in the lower 32 bits), count over the corpus, and whether no other first id is linked more often with the second."""
    counts = bundles.select(F.inline(F.arrays_zip("pairs", "counts"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("counts").alias("count"))
    of_second = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    return counts.withColumn("best", F.col("count") == F.max("count").over(of_second))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Measures of each text of a bundle, with what the counts of the corpus say of its links."""
    for batch in batches:
        for row in range(batch.num_rows):
            def values(name: str) -> pa.Array:
                return batch.column(name)[row].values
            found = values("found")
            order = np.argsort(found.field("place").to_numpy())
            links = values("links").to_numpy()
            ends = np.cumsum(np.concatenate([[0], values("n_links").to_numpy()]))
            totals = [np.concatenate([[0], np.cumsum(of[order][links])])[ends] if len(links) else np.zeros(len(ends), np.int64)
                      for of in (found.field("best").cast(pa.int64()).to_numpy(), found.field("count").to_numpy())]
            yield pa.RecordBatch.from_arrays([values("digests"), *map(values, _MEASURES), *(pa.array(np.diff(t).astype(np.int64)) for t in totals), values("groups_sha256")],
                                             ["digest", *_MEASURES, "n_best", "count_sum", "groups_sha256"])


def align(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's tokens in both vocabularies, groups, links, and how common its links are in the corpus.

    a_file is a byte-level vocabulary of the tokenizers library, b_file a
    sentencepiece model that puts a space before the text; the first gets that
    space too.  n_best counts the links whose pair is as common as any of its
    second id, count_sum adds up the corpus counts of all links.  Strings of
    special tokens are ordinary text.  A text that is null, empty, or not given
    back byte by byte by both vocabularies has no tokens: zeros and ''.  Rows
    that repeat count each by itself.
    """
    digest = F.unhex(F.sha2(F.col("text"), 256))
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    bundles = written(texts.select("text", "copies", digest.alias("digest")).mapInArrow(_bundles(a_file, b_file), _BUNDLE))
    found = (bundles.select("bundle", F.posexplode("pairs").alias("place", "pair")).join(pair_counts(bundles), "pair")
             .groupBy("bundle").agg(F.collect_list(F.struct("place", "count", "best")).alias("found")))
    none = F.array().cast("array<struct<place:int,count:bigint,best:boolean>>")
    rows = bundles.drop("pairs", "counts").join(found, "bundle", "left").withColumn("found", F.coalesce("found", none))
    measured = rows.mapInArrow(_sums, "digest binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    ids = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select("doc_id", digest.alias("digest"))
    return ids.join(measured, "digest").drop("digest")
