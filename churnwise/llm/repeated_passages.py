"""Removing every byte that lies in a long string found more than once in the corpus.

A window is a string of WINDOW bytes.  Its anchor is the string of GRAM bytes in
it with the smallest fingerprint, the leftmost of equals.  Equal windows have
equal anchors at the same place, so the neighbouring windows around one anchor (a
run) need comparing only with runs around equal anchors.

* A run whose anchor is nowhere else is unique.
* Runs that agree as a whole are repeated in all their windows.
* The others, at the edges of repeated passages, go through a suffix array.
  They are cut so that all windows of a part share a core of CORE bytes.  Parts
  with the same core stand in one array, the core being one symbol; equal
  windows are neighbours there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from churnwise.llm.storage import stored, written
from churnwise.llm.suffix_array import suffix_array
from churnwise.llm.textbytes import Fingerprints, slices, sliding_min

WINDOW = 200
GRAM = 64
SLACK = 32
CORE = WINDOW - SLACK + 1
#: Texts are searched in stretches whose fingerprints fit in a processor's cache.
BYTES_AT_ONCE = 256 << 10
SYMBOLS_AT_ONCE = 200_000
PARTS_PER_ARRAY = 2_000
_ROW = "id string, key long"
_SPAN = f"{_ROW}, first long, last long"


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, start, number of windows, place of the anchor after start, anchor, fingerprint) of each run."""
    if len(data) < WINDOW:
        return tuple(np.zeros(0, t) for t in (*[np.int64] * 4, *[np.uint64] * 2))
    prints = Fingerprints(data)
    at = np.arange(len(data) - GRAM + 1)
    gram = prints.of(at, at + GRAM)
    # The upper half of the fingerprint decides, then the place.
    low = np.uint64(2**32 - 1)
    anchor = (sliding_min(gram & ~low | at.astype(np.uint64), WINDOW - GRAM + 1) & low).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    whole = np.arange(len(anchor)) + WINDOW <= offsets[row + 1]
    new = np.ones(len(anchor), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(anchor))
    start, end = start[whole[start]], end[whole[start]]
    return row[start], start - offsets[row[start]], end - start, anchor[start] - start, gram[anchor[start]], prints.of(start, end - 1 + WINDOW)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in slices(batch.column(0), BYTES_AT_ONCE):
            anchor, count = np.unique(_runs(data, offsets)[4].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(count)], ["anchor", "n"])


def _all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in slices(batch.column(2), BYTES_AT_ONCE):
            row, start, count, place, anchor, whole = _runs(data, offsets)
            row = pa.array(row + first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row), pa.array(start), pa.array(count), pa.array(place), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
                ["id", "key", "start", "windows", "place", "anchor", "print"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut runs into parts around one core each: what stands left and right of it, and where the part begins."""
    names = ["id", "key", "start", "windows", "core", "left", "right"]
    for batch in batches:
        texts, runs = batch.column(2), batch.column(3)
        for r in range(batch.num_rows):
            out = []
            body = np.frombuffer(texts[r].as_buffer(), np.uint8)
            for run in runs[r].as_py():
                text = body[run["start"]:run["start"] + run["windows"] - 1 + WINDOW]
                a = 0
                while a < run["windows"]:
                    core = run["place"] - (run["place"] - a) // SLACK * SLACK
                    b = min(core + 1, run["windows"])
                    held = text[core:core + CORE].tobytes()
                    out.append((run["start"] + a, b - a, xxhash.xxh64_intdigest(held) - 2**63, text[a:core].tobytes(), text[core + CORE:b - 1 + WINDOW].tobytes()))
                    a = b
            yield pa.RecordBatch.from_arrays([pa.repeat(batch.column(0)[r], len(out)), pa.repeat(batch.column(1)[r], len(out)),
                                              *(pa.array(column, kind) for column, kind in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())))], names)


def repeated_windows(parts: list[tuple[int, int, bytes, bytes]]) -> list[np.ndarray]:
    """For each part (core, windows, left, right), which of its windows occur in another place of these parts."""
    symbols: list[int] = []
    cores: dict[int, int] = {}
    begins = []
    for core, _, left, right in parts:
        begins.append(len(symbols))
        symbols += [b + 1 for b in left]
        symbols.append(cores.setdefault(core, 257 + len(cores)))
        symbols += [b + 1 for b in right]
        symbols.append(0)
    text = np.array(symbols + [0] * SLACK)
    starts = np.zeros(len(text), dtype=bool)
    for begin, (_, windows, _, _) in zip(begins, parts):
        starts[begin:begin + windows] = True
    order = np.array(suffix_array(symbols), dtype=np.int64)
    order = order[starts[order]]
    window = text[order[:, None] + np.arange(SLACK)]
    same = (window[1:] == window[:-1]).all(axis=1)
    twice = np.zeros(len(text), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return [twice[begin:begin + windows] for begin, (_, windows, _, _) in zip(begins, parts)]


def _sorted_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix arrays over parts sorted by core, many cores in each, none in two."""

    def spans(held: list[dict]) -> pa.RecordBatch:
        rows = []
        for part, twice in zip(held, repeated_windows([(p["core"], p["windows"], p["left"], p["right"]) for p in held])):
            edges = np.flatnonzero(np.diff(twice.astype(np.int8), prepend=0, append=0)).tolist()
            rows += [(part["id"], part["key"], part["start"] + a, part["start"] + b - 1 + WINDOW) for a, b in zip(edges[::2], edges[1::2])]
        columns = list(zip(*rows)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], ["id", "key", "first", "last"])

    held, size = [], 0
    for batch in batches:
        for part in batch.to_pylist():
            if size >= SYMBOLS_AT_ONCE and part["core"] != held[-1]["core"]:
                yield spans(held)
                held, size = [], 0
            held.append(part)
            size += len(part["left"]) + len(part["right"]) + 2
    if held:
        yield spans(held)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, texts, out = batch.column(2), batch.column(1), []
        for r in range(batch.num_rows):
            text, kept, at, removed, runs = memoryview(texts[r].as_buffer()), hashlib.sha256(), 0, 0, 0
            reached = -1
            for span in sorted((s["first"], s["last"]) for s in spans[r].as_py() or []):
                runs += span[0] > reached
                kept.update(text[at:max(at, span[0])])
                removed += max(0, span[1] - max(at, span[0]))
                at = reached = max(reached, span[1])
            kept.update(text[at:])
            out.append((len(text), removed, runs, kept.hexdigest()))
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*out))], [batch.schema.names[0], "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(id, key, first, last) of spans of repeated windows in docs(id, key, body); spans may overlap."""
    anchors = docs.select("body").mapInArrow(_anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    repeated = stored(anchors.where("n > 1").select("anchor"))
    runs = docs.select("id", "key", "body").mapInArrow(_all_runs, f"{_ROW}, start long, windows long, place long, anchor long, print long")
    runs = written(runs.join(repeated, "anchor", "left_semi"))
    alike = runs.groupBy("anchor", "print").agg(F.count("*").alias("n"), F.min(F.struct("id", "key", "start", "windows", "place")).alias("one"))
    alike = written(alike)
    whole = runs.join(alike.where("n > 1").select("anchor", "print"), ["anchor", "print"], "left_semi")
    unclear = alike.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    asked = (alike.join(unclear.select("anchor"), "anchor", "left_semi").select("one.*")
             .groupBy("id", "key").agg(F.collect_list(F.struct("start", "windows", "place")).alias("runs")))
    parts = (docs.join(asked, ["id", "key"]).select("id", "key", "body", "runs").mapInArrow(
        _parts, f"{_ROW}, start long, windows long, core long, left binary, right binary"))
    parts = written(parts)
    cores = stored(parts.groupBy("core").agg(F.count("*").alias("n")).where("n > 1"))
    few = parts.join(cores.where(F.col("n") <= PARTS_PER_ARRAY).select("core"), "core", "left_semi")
    sorted_spans = few.repartition("core").sortWithinPartitions("core").mapInArrow(_sorted_parts, _SPAN)
    # Windows around a very common core are compared one by one, dealt out by all their bytes.
    many = parts.join(cores.where(F.col("n") > PARTS_PER_ARRAY).select("core"), "core", "left_semi")
    single = many.select("id", "key", "start", "core", "left", "right", F.explode(F.sequence(F.lit(0), (F.col("windows") - 1).cast("int"))).alias("i"))
    lead = F.octet_length("left") - F.col("i")
    single = single.select("id", "key", (F.col("start") + F.col("i")).alias("first"), "core",
                           F.substring("left", F.col("i") + 1, lead).alias("left"), F.substring("right", F.lit(1), SLACK - 1 - lead).alias("right"))
    window = ["core", "left", "right"]
    twice = single.groupBy(*window).count().where("count > 1").select(*window)
    common = single.join(twice, window, "left_semi").select("id", "key", "first", (F.col("first") + WINDOW).alias("last"))
    agreed = whole.select("id", "key", F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1 + WINDOW).alias("last"))
    return agreed.unionByName(sorted_spans).unionByName(common)


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each row when repeated passages are taken out.

    A byte is removed if a string of WINDOW bytes over it also starts at another
    place, in this text or another.  Returns the id, n_bytes, n_removed, n_spans
    (unbroken stretches removed) and kept_sha256.  A null text is an empty one;
    rows that repeat a long text lose all of it.
    """
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("given"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.xxhash64(body).alias("key"), body.alias("body"))
    spans = repeated_spans(rows).groupBy("id", "key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    joined = rows.join(spans, ["id", "key"], "left").select(F.col("given").alias(id_col), "body", "spans")
    kind = docs.schema[id_col].dataType.simpleString()
    return joined.mapInArrow(_kept, f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
