"""Hard negatives for training embedding models.

An anchor's positives are its nearest rows of the same label.  A hard negative
is a row of another label whose score lies in a window below that of a
positive: near enough to teach something, too far to be a missed positive.
Vectors are whole numbers, so every score is exact and ties are real.

Anchors and candidates meet in tiles of bounded size.  A tile multiplies its
two matrices by Strassen's method and keeps the best few rows of each anchor;
the best of all tiles are the best of the table.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from churnwise.llm.storage import written

ANCHORS_PER_TILE = 1024
CANDIDATES_PER_TILE = 4096
#: Below this size the plain product is faster than seven smaller ones.
LEAF = 32
#: Longer vectors (squared) could not be scored and compared in 64 bits.
LONGEST_SQUARED = float(1 << 55)
_NONE = np.iinfo(np.int64).min


def inner_products(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Every row of a times every row of b, by Strassen's method, exact in int64.

    Odd sides get a row or column of zeros before they are halved.
    """
    (m, k), n = a.shape, len(b)
    if min(m, k, n) <= leaf:
        return a @ b.T
    if m % 2 or k % 2 or n % 2:
        a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, n % 2), (0, k % 2)))
        return inner_products(a, b, leaf)[:m, :n]
    h, i, j = m // 2, k // 2, n // 2
    a11, a12, a21, a22 = a[:h, :i], a[:h, i:], a[h:, :i], a[h:, i:]
    b11, b21, b12, b22 = b[:j, :i], b[:j, i:], b[j:, :i], b[j:, i:]
    p1 = inner_products(a11 + a22, b11 + b22, leaf)
    p2 = inner_products(a21 + a22, b11, leaf)
    p3 = inner_products(a11, b12 - b22, leaf)
    p4 = inner_products(a22, b21 - b11, leaf)
    p5 = inner_products(a11 + a12, b22, leaf)
    p6 = inner_products(a21 - a11, b11 + b12, leaf)
    p7 = inner_products(a12 - a22, b21 + b22, leaf)
    out = np.empty((m, n), np.int64)
    out[:h, :j], out[:h, j:] = p1 + p4 - p5 + p7, p3 + p5
    out[h:, :j], out[h:, j:] = p2 + p4, p1 - p2 + p3 + p6
    return out


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """One row for each vector; shorter vectors end in zeros."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, score) of the highest `count` scores of each row, the first of equal ones first; takes them out of scores."""
    rows, found = np.arange(len(scores)), []
    for _ in range(min(count, scores.shape[1])):
        at = scores.argmax(axis=1)
        found.append((rows, at, scores[rows, at]))
        scores[rows, at] = _NONE
    if not found:
        return (np.zeros(0, np.int64),) * 3
    row, column, score = map(np.concatenate, zip(*found))
    held = score > _NONE
    return row[held], column[held], score[held]


def _tile(anchors: pa.Table, rows: pa.Table):
    """Candidates in the order of their ids, and every anchor's score with each of them."""
    rows = rows.sort_by("id")
    a, b = _matrix(anchors["vector"]), _matrix(rows["vector"])
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    same = anchors["label"].to_numpy()[:, None] == rows["label"].to_numpy()[None, :]
    return anchors["id"].to_numpy(), rows["id"].to_numpy(), same, inner_products(a, b)


def _nearest_positives(count: int):
    def of(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, others, same, scores = _tile(anchors, rows)
        scores[~same | (ids[:, None] == others[None, :])] = _NONE
        row, column, score = _best(scores, count)
        return pa.table({"anchor_id": ids[row], "positive_id": others[column], "positive_score": score})
    return of


def _window_negatives(count: int, low: int, high: int):
    def of(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, others, same, scores = _tile(anchors, rows)
        scores[same] = _NONE
        found = []
        positives = anchors["positives"].to_pylist()
        for place in range(max(map(len, positives), default=0)):
            having = np.array([i for i, p in enumerate(positives) if len(p) > place])
            positive = np.array([positives[i][place]["positive_id"] for i in having])
            bound = np.array([positives[i][place]["positive_score"] for i in having])
            near = scores[having]
            near[(near < -(-low * bound // 100)[:, None]) | (near > (high * bound // 100)[:, None])] = _NONE
            row, column, score = _best(near, count)
            found.append((ids[having[row]], positive[row], others[column], bound[row], score))
        parts = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 5
        return pa.table(dict(zip(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"), parts)))
    return of


def _scorable(rows: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """id, label and whole-number vector of the rows that take part, one for each id."""
    vector = F.col("vector").cast("array<double>")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return (rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~odd)
            .withColumn("vector", F.transform(vector, lambda x: F.floor(x * scale)))
            .where(squared < LONGEST_SQUARED)
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))


def _met(anchors: DataFrame, rows: DataFrame, blocks: int, cells: int, work, schema: str) -> DataFrame:
    """Apply work to every block of anchors with every cell of rows."""

    def dealt(df: DataFrame, own: int, others: int, tile) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(own))
        return df.withColumn("place", place).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).withColumn("tile", tile).drop("place", "other")

    # New names for the columns tell the two sides apart, which come from one table.
    left = dealt(anchors.toDF(*anchors.columns), blocks, cells, F.col("place") * cells + F.col("other"))
    right = dealt(rows, cells, blocks, F.col("other") * cells + F.col("place"))
    return left.groupBy("tile").cogroup(right.groupBy("tile")).applyInArrow(work, schema)


def _first(df: DataFrame, count: int, groups: list[str], id_col: str, score_col: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc(score_col), id_col)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its nearest positives, the nearest rows of other labels within the window.

    is_anchor is a condition on the column id.  A component x counts as
    floor(scale * x), a score is the inner product, and equal scores go by the
    smaller id.  The window is given in percent of the positive's score.

    Rows without id, label or vector, with a null, NaN or infinite component, or
    with a vector too long for scores of 64 bits take no part.  Of rows that
    share an id, the least by label and vector counts.  A shorter vector is
    taken to end in zeros.  An anchor without positives or without rows in the
    window has no result.
    """
    held = written(_scorable(rows, id_col, vector_col, label_col, scale))
    anchors = held.where(is_anchor)
    blocks = math.ceil(anchors.count() / ANCHORS_PER_TILE) or 1
    cells = math.ceil(held.count() / CANDIDATES_PER_TILE) or 1

    near = _met(anchors, held, blocks, cells, _nearest_positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = _first(near, positives, ["anchor_id"], "positive_id", "positive_score")
    listed = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    found = _met(anchors.join(listed, "id"), held, blocks, cells, _window_negatives(negatives, *window),
                 "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return (_first(found, negatives, ["anchor_id", "positive_id"], "negative_id", "negative_score")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
