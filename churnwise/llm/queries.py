"""The text operators applied to whole tables of a tables folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from churnwise.llm import hard_negatives as mining
from churnwise.llm import repeated_passages as removal
from churnwise.llm import alignment, block_names, byte_bpe, language_id, licenses, mixing, packing, personal_data, quality, simhash, warc
from churnwise.sources.workspace import shared_root


TOKENIZER_FOLDER = "TOKENIZER_DIR"


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ[TOKENIZER_FOLDER], name)


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the copy that stays and the size of its group of equal texts."""
    return (block_names.exact_duplicates(documents(spark, tables))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its fingerprint and the group of near-duplicates it belongs to."""
    return (simhash.near_duplicates(documents(spark, tables))
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = documents(spark, tables)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    dictionaries = language_id.learn_dictionaries(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.margin").alias("score"), "found.accepted")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens packed into sequences of 4096."""
    return packing.pack(packing.token_pieces(documents(spark, tables), tokenizer("word_bpe_49k.json")))


def byte_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded to byte-level tokens and decoded again, as digests."""
    file = tokenizer("byte_bpe_50k.json")
    encoded = byte_bpe.encode(documents(spark, tables), file)
    digests = encoded.select(F.struct("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256")).alias("of"), "ids")
    return byte_bpe.decode(digests, file, "of").select("of.*", F.sha2("data", 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: counts by kind, and where each piece stands."""
    found = personal_data.find_personal_data(documents(spark, tables).select("doc_id", "text"))
    base = ("email", "ip", "card", "phone")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, base), F.sha2(listed(F.filter(F.col("spans"), lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Every page written to WARC archives in the shared folder, as its record reads when they are read back."""
    folder = f"{shared_root(spark)}/warc-{uuid.uuid4().hex}"
    manifest = warc.write_warc(warc.page_records(spark.read.parquet(f"{tables}/pages.parquet")), folder)
    found = warc.read_warc(manifest, folder)
    return found.select(warc.page_id(F.col("record_id")).cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        warc.page_id(F.col("refers_to")).cast("long").alias("refers_to"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Repetition, symbols and likeness to trusted text of every document, and whether it is kept.

    Documents labelled good and not toxic are trusted.
    """
    docs = documents(spark, tables)
    trusted = spark.read.parquet(f"{tables}/labels.parquet").where("quality = 1 and toxic = 0")
    ratios = quality.log_ratios(quality.feature_counts(docs, trusted))
    found = quality.judge(quality.assess(docs, ratios))
    return found.select("doc_id", *quality.COUNTS, "base_failed", "kept", "score")


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Every licence notice in the documents, with its place."""
    return licenses.find_licenses(documents(spark, tables))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages of 200 bytes and more that occur elsewhere, as counts and a digest."""
    return removal.remove_repeated(documents(spark, tables))


def hard_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives of every fiftieth vector against all vectors.

    Every seventh vector first moves on to the next of the ten labels, so that near vectors of other labels are there to be found.
    """
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mining.hard_negatives(vectors.withColumn("label", moved), F.col("id") % 50 == 0)


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens in a byte-level and a piece vocabulary, and how they correspond."""
    return alignment.align(documents(spark, tables), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, with weights 5, 2 and 1 in turn."""
    return mixing.mix(documents(spark, tables)).drop("source")
