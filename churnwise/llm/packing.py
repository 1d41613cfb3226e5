"""Packing tokenised documents into sequences of a fixed length.

The packing is planned on counts of lengths, of which there are no more than a
sequence has tokens, however large the corpus.  Pieces above one third of a
sequence are matched first: at most two of them share one, each with the
largest partner that fits.  The others then go, largest first, where they leave
the least room.  In the end the pieces of each length are numbered, and their
numbers say where in the plan they belong.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from churnwise.llm.encoding import encoder_of, runs
from churnwise.llm.storage import stored

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
ROWS_PER_BUCKET = 100_000


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """The pieces of each row's token ids, end_id last: id, piece, start, length and ids.

    Only a document longer than a sequence is cut, into whole sequences and a rest.
    A null text is an empty one: its only token is end_id.
    """
    step, end = 4 * sequence_tokens, np.array([end_id], dtype="<u4").tobytes()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer_file, spaced=False)
        for batch in batches:
            for first, texts in runs(batch.column(1)):
                row, at, ids = [], [], []
                for i, found in enumerate(encoder.ids(texts)):
                    found += end
                    for start in range(0, len(found), step):
                        row.append(first + i)
                        at.append(start // 4)
                        ids.append(found[start:start + step])
                start = pa.array(at, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array([a // sequence_tokens for a in at], pa.int32()), start,
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64())],
                    [id_col, "piece", "start", "length", "ids_crc32"])

    chosen = docs.select(id_col, text_col)
    kind = chosen.schema[id_col].dataType.simpleString()
    return chosen.mapInArrow(of, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go, given how many there are.

    Returns rows (length, first, sequence, offset, each): from the piece numbered
    first among those of this length on, each sequence from the given one on
    takes `each` pieces, the first of them at the given offset.
    """
    counts = {n: c for n, c in counts.items() if c}
    used = dict.fromkeys(counts, 0)
    # A group is some sequences that are filled alike: [first sequence, how many, [(length, first, offset, each), ...]].
    room: dict[int, list] = {}
    sizes: list[int] = []
    sequences = 0

    def leave(gap: int, group: list) -> None:
        if gap not in room:
            insort(sizes, gap)
            room[gap] = []
        room[gap].append(group)

    def put(length: int, many: int, each: int, group: list, gap: int) -> None:
        """Give `each` pieces to so many sequences of the group."""
        group[2].append((length, used[length], group[0], capacity - gap, each))
        used[length] += many * each
        counts[length] -= many * each

    plan: list[tuple[int, int, int, int, int]] = []
    done: list[list] = []
    large = sorted((n for n in counts if 3 * n > capacity), reverse=True)
    for length in large:
        while counts[length]:
            partner = next((n for n in large if n <= capacity - length and counts[n] - (n == length) > 0), None)
            if partner is None:
                many = counts[length]
            else:
                many = counts[length] // 2 if partner == length else min(counts[length], counts[partner])
            group = [sequences, many, []]
            sequences += many
            put(length, many, 1, group, capacity)
            gap = capacity - length
            if partner is not None:
                put(partner, many, 1, group, gap)
                gap -= partner
            leave(gap, group)
    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while counts[length]:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                each = min(capacity // length, counts[length])
                group = [sequences, counts[length] // each, []]
                sequences += group[1]
                gap = capacity
            else:
                gap = sizes[at]
                each = min(gap // length, counts[length])
                group = room[gap].pop()
                if not room[gap]:
                    del room[gap], sizes[at]
                many = counts[length] // each
                if many < group[1]:
                    # The rest of the group stays as it is; what it holds so far is settled for all of them.
                    leave(gap, [group[0] + many, group[1] - many, []])
                    group[1] = many
            put(length, group[1], each, group, gap)
            done.append(group)
            leave(gap - each * length, [group[0], group[1], []])
    for groups in [*room.values(), done]:
        for group in groups:
            plan += group[2]
    return sorted(set(plan))


def pack(pieces: DataFrame, id_col: str = "doc_id", sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """pieces with sequence_id and offset, packed into few sequences of at most sequence_tokens.

    Each sequence is filled from offset 0 without gaps.  Pieces are numbered
    within their length and one of many hash buckets, so a length that most of
    them share is not gathered in one task.
    """
    pieces = stored(pieces)
    buckets = 16 + pieces.count() // ROWS_PER_BUCKET
    bucket = F.pmod(F.xxhash64(id_col, "piece", "ids_crc32"), F.lit(buckets))
    by_bucket = stored(pieces.groupBy("length", bucket.alias("bucket")).agg(F.count("*").alias("n")))
    counts = {r["length"]: r["n"] for r in by_bucket.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = by_bucket.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy(id_col, "piece", "ids_crc32")
    numbered = (pieces.withColumn("bucket", bucket).withColumn("number", F.row_number().over(within) - 1)
                .join(begins, ["length", "bucket"]).withColumn("number", F.col("number") + F.col("before")))
    plan = np.array(plan_sequences(counts, sequence_tokens), dtype=np.int64).reshape(-1, 5)
    span = 1 << 48

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = plan[np.searchsorted(plan[:, 0] * span + plan[:, 1], length.to_numpy() * span + number.to_numpy(), side="right") - 1]
        on = number.to_numpy() - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + on // row[:, 4], "offset": row[:, 3] + on % row[:, 4] * row[:, 0]})

    return numbered.withColumn("at", place("length", "number")).select(*pieces.columns, "at.sequence_id", "at.offset")
