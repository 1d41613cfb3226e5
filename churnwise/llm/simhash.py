"""Near-duplicate documents by SimHash and multi-index hashing.

Two fingerprints of 64 bits that differ in at most d bits must, when cut into m
segments, agree in one segment up to d // m bits.  So each fingerprint is filed
under each of its segments, and looked up under every value within that small
distance of its own segments.  What the lookup fetches is verified on all 64
bits.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from churnwise.llm.components import connected_components
from churnwise.llm.storage import keep_rows, row_key, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENTS = 2
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned fingerprint: a bit is set if more than half the shingles' XXH64 values have it.

    A-Z are lower-cased; a text shorter than a shingle is one shingle; a text
    without words, or a null, has fingerprint 0.
    """
    words = _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), _AT_ONCE):
        part = range(at, min(at + _AT_ONCE, len(ends)))
        hashes = np.array([xxhash.xxh64_intdigest(line[starts[i]:ends[i]], 42) for i in part], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return of(text)


def _ball(bits: int, radius: int) -> list[int]:
    """All numbers of so many bits with at most radius of them set."""
    return [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(range(bits), r)]


def close_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct values of prints.fingerprint that differ in at most max_distance bits.

    The first max_distance % segments + 1 segments are searched up to
    max_distance // segments bits, the others up to one bit less; a pair that
    all these searches miss differs in more than max_distance bits.
    """
    width = 64 // segments
    radius, rest = divmod(max_distance, segments)
    filed, sought = [], []
    for i in range(segments):
        bits = width if i < segments - 1 else 64 - width * (segments - 1)
        within = radius if i <= rest else radius - 1
        if within < 0:
            continue
        segment = F.shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << bits) - 1 if bits < 64 else -1)
        filed.append(F.struct(F.lit(i).alias("segment"), segment.alias("value")))
        sought += [F.struct(F.lit(i).alias("segment"), segment.bitwiseXOR(F.lit(mask)).alias("value")) for mask in _ball(bits, within)]
    table = prints.select(F.col("fingerprint").alias("a"), F.inline(F.array(*filed)))
    lookups = prints.select(F.col("fingerprint").alias("b"), F.inline(F.array(*sought)))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return lookups.join(table, ["segment", "value"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Each row's id, row_key, fingerprint (a signed number), component and component_id.

    Documents are linked when their fingerprints differ in at most max_distance
    bits; component is the smallest fingerprint that links lead to and names the
    group.  component_id is the smallest id there, null if all ids are null, so
    groups may share it where ids are null or repeated.  Texts without words share fingerprint 0.  Repeated rows
    come back as often as they came.
    """
    rows = stored(docs.select(id_col, row_key(id_col, text_col).alias("row_key"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")))
    prints = rows.groupBy("fingerprint").agg(F.min(id_col).alias("least_id"))
    links = close_fingerprints(prints.select("fingerprint"), max_distance)
    components = connected_components(links)
    grouped = stored(prints.join(components, F.col("fingerprint") == F.col("node"), "left")
                     .select("fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")))
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    of_print = stored(grouped.join(least, "component").select("fingerprint", "component", "component_id"))
    return rows.join(of_print, "fingerprint").select(id_col, "row_key", "fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """docs with one row for each group of near-duplicates: that with the smallest id.

    Where rows of that id differ in text, the one whose text has the smallest
    digest stays.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    first = found.where(F.col(id_col).eqNullSafe(F.col("component_id"))).groupBy("component").agg(F.min("row_key").alias("row_key"))
    return keep_rows(docs, first, id_col, text_col)
