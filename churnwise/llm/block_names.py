"""Exact de-duplication by naming blocks.

Each text is cut into blocks of a fixed size.  All blocks of the corpus are
sorted and every distinct block gets an integer name.  Names of adjacent blocks
are then paired and the pairs named in the same way, until one name is left for
each document.  Two documents have the same length in blocks and the same name
exactly if their texts are the same, byte for byte; no digest decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from churnwise.llm.storage import keep_rows, row_key, stored

BLOCK_BYTES = 16384
NAMES_PER_TASK = 1 << 40


def _name_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct contents of one sorted partition.

    Copies of one content may lie in neighbouring partitions.  So the contents
    under the first and the last hash of a partition are returned as well, to be
    matched with those of its neighbours.
    """
    name = TaskContext.get().partitionId() * NAMES_PER_TASK - 1
    first_hash, before, borders, latest = None, None, [], []
    schema = None
    for batch in batches:
        if not batch.num_rows:
            continue
        content, hashes = batch.column("content"), batch.column("hash").to_numpy()
        new = np.ones(batch.num_rows, dtype=bool)
        new[0] = before is None or content[0].as_py() != before
        new[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        names = name + np.cumsum(new)
        name, before = int(names[-1]), content[-1].as_py()
        first_hash = hashes[0] if first_hash is None else first_hash
        if latest and latest[0][0] != hashes[-1]:
            latest = []
        for i in np.flatnonzero(new & ((hashes == first_hash) | (hashes == hashes[-1]))):
            (borders if hashes[i] == first_hash else latest).append((hashes[i], content[int(i)].as_py(), int(names[i])))
        out = pa.RecordBatch.from_arrays(
            [batch.column("row_key"), batch.column("n_blocks"), batch.column("place"), pa.array(names), pa.nulls(batch.num_rows, pa.binary())],
            ["row_key", "n_blocks", "place", "name", "border"])
        schema = out.schema
        yield out
    if schema is not None:
        kept = borders + latest
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(kept), schema.field(0).type), pa.nulls(len(kept), pa.int64()), pa.nulls(len(kept), pa.int64()),
             pa.array([x[2] for x in kept], pa.int64()), pa.array([x[1] for x in kept], pa.binary())], schema.names)


def integer_names(blocks: DataFrame) -> DataFrame:
    """Replace the binary column content by an integer name: equal names exactly for equal contents.

    Takes and keeps row_key, n_blocks and place.  Rows are dealt out by ranges of
    content hash and row, so copies of one content, however many, spread over
    tasks.
    """
    hashed = blocks.withColumn("hash", F.xxhash64("content"))
    dealt = hashed.repartitionByRange("hash", F.xxhash64("row_key", "place")).sortWithinPartitions("hash", "content")
    named = stored(dealt.mapInArrow(_name_sorted, "row_key string, n_blocks long, place long, name long, border binary"))
    # A partition has two border hashes, so this table is as small as the number of partitions.
    borders = named.where(F.col("border").isNotNull()).select("border", "name")
    same = (borders.join(borders.groupBy("border").agg(F.min("name").alias("first_name")), "border")
            .where("name != first_name").select("name", "first_name"))
    return (named.where(F.col("border").isNull()).join(F.broadcast(same), "name", "left")
            .select("row_key", "n_blocks", "place", F.coalesce("first_name", "name").alias("name")))


def document_names(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(row_key, n_blocks, name) of each distinct pair of id and text; a null text is an empty one."""
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(row_key(id_col, text_col).alias("row_key"), body.alias("body"))
    texts = texts.withColumn("n_blocks", F.greatest(F.lit(1), F.ceil(F.octet_length("body") / block_bytes)).cast("long"))
    blocks = texts.select("row_key", "n_blocks", F.posexplode(F.transform(
        F.sequence(F.lit(0), (F.col("n_blocks") - 1).cast("int")),
        lambda i: F.substring("body", i * block_bytes + 1, F.lit(block_bytes)))).alias("place", "content"))
    level = integer_names(blocks.withColumn("place", F.col("place").cast("long"))).distinct()
    finished, width = [], 1
    while True:
        done = level.where(F.col("n_blocks") <= width)
        finished.append(done.select("row_key", "n_blocks", "name"))
        longer = level.where(F.col("n_blocks") > width)
        if longer.isEmpty():
            break
        even = F.col("place") % 2 == 0
        pairs = (longer.groupBy("row_key", "n_blocks", F.floor(F.col("place") / 2).alias("place"))
                 .agg(F.max(F.when(even, F.col("name"))).alias("left"), F.max(F.when(~even, F.col("name"))).alias("right")))
        level = integer_names(pairs.select("row_key", "n_blocks", "place", F.concat_ws(",", "left", "right").cast("binary").alias("content")))
        width *= 2
    names = finished[0]
    for more in finished[1:]:
        names = names.unionByName(more)
    return names


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents with the same text.

    Returns one row for each distinct pair of id and text: the id, row_key,
    keep_id (the largest id of the group), group_size, kept and text_sha256.
    Rows that repeat both id and text count once.  A null text equals an empty
    one; a null id is smaller than any other.  An empty table gives no rows.
    """
    id_text = F.expr("if(length(row_key) > 65, substring(row_key, 1, length(row_key) - 65), null)")
    named = stored(document_names(docs, id_col, text_col).withColumn(id_col, id_text.cast(docs.schema[id_col].dataType)))
    groups = stored(named.groupBy("n_blocks", "name").agg(F.max(id_col).alias("keep_id"), F.count("*").alias("group_size")))
    return (named.join(groups, ["n_blocks", "name"])
            .select(id_col, "row_key", "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.right("row_key", F.lit(64)).alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with one row for each distinct text: that with the largest id."""
    return keep_rows(docs, exact_duplicates(docs, id_col, text_col).where("kept"), id_col, text_col)
