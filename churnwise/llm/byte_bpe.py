"""Byte-level BPE: texts to token ids with character offsets, and ids back to bytes and texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from churnwise.llm.encoding import byte_characters, encoder_of, runs

#: Encoding and decoding workers run side by side, so each holds less than one that works alone.
REMEMBERED = 250_000
RUN_BYTES = 1 << 20


def token_bytes(tokenizer_file: str) -> pa.Array:
    """The bytes of each token id: every character of the token's name turned back into its byte."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    back = {c: b for b, c in byte_characters().items()}
    names = {i: name for name, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    special = {i for i, t in tokenizer.get_added_tokens_decoder().items() if t.special}
    return pa.array([names[i].encode() if i in special else bytes(back[c] for c in names[i]) for i in range(max(names) + 1)], pa.large_binary())


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.zeros(len(parts) + 1, dtype=np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *parts]), kind))


def _joined(table: pa.Array, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the tokens one after the other, and where each begins."""
    taken = table.take(pa.array(flat))
    if not len(flat):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    return np.frombuffer(taken.buffers()[2], np.uint8), np.frombuffer(taken.buffers()[1], np.int64)[:len(flat) + 1]


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, token ids and starts: the character in which each token begins.

    Several tokens may begin in one character that takes several bytes.  A null
    text is an empty one and has no tokens.  Strings of special tokens are
    ordinary text.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = encoder_of(tokenizer_file, True, REMEMBERED), token_bytes(tokenizer_file)
        for batch in batches:
            for first, texts in runs(batch.column(1), RUN_BYTES):
                ids = [np.frombuffer(i, dtype="<i4") for i in encoder.ids(texts)]
                data, begins = _joined(table, np.concatenate(ids))
                characters = np.cumsum((data & 0xC0) != 0x80)
                ends = np.cumsum([0, *map(len, ids)])
                starts = []
                for a, b in zip(ends[:-1], ends[1:]):
                    at = characters[begins[a:b]] if b > a else np.zeros(0, np.int64)
                    starts.append((at - at[:1]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:first + len(texts)], _lists(ids, pa.int32()), _lists(starts, pa.int32())], [id_col, "ids", "starts"])

    chosen = docs.select(id_col, text_col)
    kind = chosen.schema[id_col].dataType.simpleString()
    return chosen.mapInArrow(of, f"`{id_col}` {kind}, ids array<int>, starts array<int>")


def decode(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Each row's id, the bytes that its token ids stand for, and their text.

    A character whose bytes are spread over several tokens comes back whole.
    Where a list of ids begins or ends inside a character, data has the bytes as
    they are and text has U+FFFD in their place.  A null list is an empty one.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(tokenizer_file)
        for batch in batches:
            ids = batch.column(1)
            lengths = np.where(ids.is_valid().to_numpy(zero_copy_only=False), np.diff(np.asarray(ids.offsets)), 0)
            data, begins = _joined(table, ids.flatten().to_numpy())
            ends = begins[np.cumsum([0, *lengths])]
            whole = [data[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(whole, pa.binary()), pa.array([w.decode("utf-8", "replace") for w in whole], pa.string())],
                                             [id_col, "data", "text"])

    chosen = encoded.select(id_col, ids_col)
    kind = chosen.schema[id_col].dataType.simpleString()
    return chosen.mapInArrow(of, f"`{id_col}` {kind}, data binary, text string")
