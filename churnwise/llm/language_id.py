"""Language identification by compression.

For each language a zstandard dictionary is filled with raw text of that
language.  A text is encoded with each dictionary; it is taken to be in the
language whose dictionary gives the smallest output.  Where the runner-up is
almost as good, the text is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 256
SAMPLE_CHARS = 4096
DICTIONARY_BYTES = 1 << 18
MAX_LANGUAGES = 256
MIN_MARGIN = 0.005
PIECE_BYTES = 4096
LEVEL = 5
_LETTER = regex.compile(r"\p{L}")
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> bytes:
    """Lower-cased words, all else being one space: digits, marks and capitals say nothing about the language."""
    return _NOT_LETTERS.sub(" ", text.lower()).encode("utf-8", "surrogatepass")


def learn_dictionaries(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Raw text of each language, up to DICTIONARY_BYTES from at most SAMPLE_DOCUMENTS
    documents of SAMPLE_CHARS characters each.

    Ids are dealt into as many buckets by hash and each bucket gives its
    smallest id, so the sample is the same however the table is partitioned.
    Rows without id, text or language teach nothing.  At most MAX_LANGUAGES
    languages are learned, the commonest first, so the result is bounded.
    """
    known = labelled.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    known = known.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    languages = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).select("lang")
    chosen = (known.join(F.broadcast(languages), "lang").groupBy("lang", F.pmod(F.xxhash64("id"), F.lit(SAMPLE_DOCUMENTS)).alias("bucket"))
              .agg(F.min("id").alias("id")).select("id", "lang"))
    start = F.greatest(F.lit(1), F.floor((F.length("text") - SAMPLE_CHARS) / 2)).cast("int")
    rows = (known.join(F.broadcast(chosen), ["id", "lang"]).select("lang", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("part"))
            .distinct().orderBy("lang", F.xxhash64("part"), "part").collect())
    found: dict[str, list[bytes]] = {}
    for row in rows:
        if _LETTER.search(row["part"]):
            found.setdefault(row["lang"], []).append(_letters(row["part"]))
    return {lang: b" ".join(parts)[:DICTIONARY_BYTES] for lang, parts in found.items()}


class CompressionClassifier:
    """Encodes texts with one prepared dictionary for each language."""

    def __init__(self, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN):
        self._min_margin = min_margin
        self._languages = sorted(dictionaries)
        self._encoders = []
        for lang in self._languages:
            raw = zstandard.ZstdCompressionDict(dictionaries[lang].ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            self._encoders.append(zstandard.ZstdCompressor(dict_data=raw, write_content_size=False, write_dict_id=False))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, margin, accepted); the margin is the share of the runner-up's output that the best one saves.

        A null or a text without letters is undetermined and not accepted; so is
        every text if no language was learned.  With one language there is no
        runner-up, and the margin is 1.
        """
        if not text or not self._languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0, False
        data = _letters(text)
        pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = sorted((sum(len(encoder.compress(p)) for p in pieces), lang) for encoder, lang in zip(self._encoders, self._languages))
        margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
        return sizes[0][1], margin, margin >= self._min_margin


def identify(text: Column, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """struct(lang, margin, accepted) of each text, read whole."""

    @F.pandas_udf("lang string, margin double, accepted boolean")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = CompressionClassifier(dictionaries, min_margin)
        for texts in batches:
            yield pd.DataFrame([classifier.predict(t) for t in texts], columns=["lang", "margin", "accepted"])

    return of(text)


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", min_margin: float = MIN_MARGIN) -> DataFrame:
    """docs without the rows whose language is undetermined or rejected."""
    return docs.where(identify(F.col(text_col), dictionaries, min_margin)["accepted"])
