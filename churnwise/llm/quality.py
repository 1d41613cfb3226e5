"""Quality of documents: counts of repetition and symbols, and likeness to trusted text.

Runs of three bytes are hashed into a fixed number of features, so that words
never met before are judged by their parts.  Two multinomials over these features are estimated, one from
documents trusted to be good and one from the whole corpus.  A document's score
is the mean log-ratio of the two over its features, and every document whose
score is below one fixed threshold is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from churnwise.llm.textbytes import Fingerprints, mix, slices, words

FEATURES = 1 << 16
TRUSTED_DOCUMENTS = 20_000
GRAM_BYTES = 3
PRIOR = 0.1
MIN_SCORE = -0.65
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_ODD = np.uint64(0x9E3779B97F4A7C15)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, same): order sorts by value and row; same says that an item equals the one before it there."""
    key = mix(value + row.astype(np.uint64) * _ODD)
    order = np.argsort(key, kind="stable")
    same = np.zeros(len(key), dtype=bool)
    same[1:] = (key[order[1:]] == key[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    return order, same


def gram_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of each run of GRAM_BYTES bytes within a row."""
    n = max(len(data) - GRAM_BYTES + 1, 0)
    gram = np.zeros(n, dtype=np.uint64)
    for i in range(GRAM_BYTES):
        gram = gram * np.uint64(256) + data[i:n + i]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inner = row[:n] == row[len(row) - n:]
    return row[:n][inner], (mix(gram[inner]) % np.uint64(FEATURES)).astype(np.int64)


class WordView:
    """Words of a run of texts and their fingerprints."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self.rows = data, offsets, len(offsets) - 1
        self.prints = Fingerprints(data)
        self.start, self.end, self.row = words(data, offsets)
        self.word = self.prints.of(self.start, self.end)

    def counts(self) -> dict[str, np.ndarray]:
        """COUNTS of each row."""
        begin, end = self.offsets[:-1], self.offsets[1:]
        characters = np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])
        symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[self.data])])
        found = {"n_words": np.bincount(self.row, minlength=self.rows),
                 "word_chars": np.bincount(self.row, characters[self.end] - characters[self.start], self.rows),
                 "n_symbols": symbols[end] - symbols[begin]}
        breaks = np.flatnonzero(self.data == 0x0A)
        full = end > begin
        line_start = np.sort(np.concatenate([begin[full], breaks + 1]))
        line_end = np.sort(np.concatenate([end[full], breaks]))
        worded = np.searchsorted(self.start, line_start) < np.searchsorted(self.start, line_end)
        line_start, line_end = line_start[worded], line_end[worded]
        line_row = np.searchsorted(self.offsets, line_start, side="right") - 1
        order, same = _repeated(line_row, self.prints.of(line_start, line_end))
        found["n_dup_lines"] = np.bincount(line_row[order[same]], minlength=self.rows)
        n = len(self.word) - WINDOW_WORDS + 1
        covered = np.zeros(len(self.word), dtype=bool)
        if n > 0:
            at = np.flatnonzero(self.row[:n] == self.row[WINDOW_WORDS - 1:])
            window = np.zeros(len(at), dtype=np.uint64)
            for i in range(WINDOW_WORDS):
                window = mix(window * _ODD + self.word[at + i])
            order, same = _repeated(self.row[at], window)
            twice = same.copy()
            twice[:-1] |= same[1:]
            for i in range(WINDOW_WORDS):
                covered[at[order[twice]] + i] = True
        found["n_repeat_words"] = np.bincount(self.row[covered], minlength=self.rows)
        return {k: v.astype(np.int64) for k, v in found.items()}


def feature_counts(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> pd.DataFrame:
    """How often each feature occurs in the trusted documents and in all documents.

    trusted holds the ids of trusted documents, of which at most
    TRUSTED_DOCUMENTS are used; all of docs is counted.  The result has at most
    FEATURES rows.
    """
    some = trusted.select(F.col(id_col).alias("_trusted")).where("_trusted is not null").distinct()
    some = some.orderBy(F.xxhash64("_trusted"), "_trusted").limit(TRUSTED_DOCUMENTS)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, FEATURES), dtype=np.int64)
        for batch in batches:
            chosen = batch.column(1).to_numpy(zero_copy_only=False)
            for first, data, offsets in slices(batch.column(0)):
                row, feature = gram_features(data, offsets)
                sums[1] += np.bincount(feature, minlength=FEATURES)
                sums[0] += np.bincount(feature[chosen[first:first + len(offsets) - 1][row]], minlength=FEATURES)
        seen = np.flatnonzero(sums[1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(sums[0][seen]), pa.array(sums[1][seen])], ["feature", "in_trusted", "in_all"])

    marked = docs.join(F.broadcast(some), F.col(id_col) == F.col("_trusted"), "left").select(F.col(text_col), F.col("_trusted").isNotNull())
    return (marked.mapInArrow(of, "feature long, in_trusted long, in_all long")
            .groupBy("feature").agg(F.sum("in_trusted").alias("in_trusted"), F.sum("in_all").alias("in_all")).toPandas())


def log_ratios(counts: pd.DataFrame, prior: float = PRIOR) -> np.ndarray:
    """log(trusted share / corpus share) of each feature.

    Each trusted count starts from `prior` counts dealt by the corpus's own
    shares, scaled to the number of features, so a feature too rare to judge has a
    ratio near 1.
    """
    ratios = np.zeros(FEATURES)
    if len(counts) and counts["in_trusted"].sum():
        share = counts["in_all"] / counts["in_all"].sum()
        added = prior * FEATURES
        trusted = (counts["in_trusted"] + added * share) / (counts["in_trusted"].sum() + added)
        ratios[counts["feature"]] = np.log(trusted / share)
    return ratios


def assess(docs: DataFrame, ratios: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, COUNTS and score.

    A text of under GRAM_BYTES bytes has score 0, as has every text if nothing is trusted; a
    null text is an empty one.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                view = WordView(data, offsets)
                counts = view.counts()
                row, feature = gram_features(data, offsets)
                mean = np.bincount(row, ratios[feature], view.rows) / np.maximum(np.bincount(row, minlength=view.rows), 1)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:first + view.rows], *(pa.array(counts[c]) for c in COUNTS), pa.array(mean)], [id_col, *COUNTS, "score"])

    chosen = docs.select(id_col, text_col)
    kind = chosen.schema[id_col].dataType.simpleString()
    return chosen.mapInArrow(of, f"`{id_col}` {kind}, {', '.join(f'{c} long' for c in COUNTS)}, score double")


def judge(assessed: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """assessed with base_failed (too short or too repetitive) and kept (neither that nor unlike trusted text)."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return assessed.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
