"""Tokenizer files of the tokenizers library applied to Arrow batches.

Words come back again and again in a corpus, and a tokenizer that splits texts
by a pattern makes no token across the places where the pattern always splits.
So a text is cut at such places, each distinct stretch is encoded once by the
library, and its tokens are reused.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

REMEMBERED = 600_000
_STRETCH = regex.compile(r" ?\S+|\s+(?!\S)|\s+")
_RARE_SPACE = regex.compile(r"[\s--[ \n]]", regex.V1)


def spaced_stretches(text: str) -> list[str]:
    """Cut before each space that stands between two words, and around longer white space.

    For vocabularies in which a token may begin with the one space before a word.
    """
    if "  " in text or " \n" in text or "\n " in text or "\0" in text or _RARE_SPACE.search(text):
        return _STRETCH.findall(text)
    return text.replace(" ", "\0 ").split("\0")


def bare_stretches(text: str) -> list[str]:
    """Cut at spaces and line ends and leave these out, for vocabularies without white space or capitals."""
    return (text.lower() if text.isascii() else text).replace("\n", " ").split(" ")


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take, in
    order, the characters from U+0100 on.
    """
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {**{b: chr(b) for b in shown}, **{b: chr(256 + i) for i, b in enumerate(hidden)}}


#: How the vocabularies split a text before merging bytes.
WITH_SPACE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WITHOUT_SPACE = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
_CHARACTER_OF = byte_characters()


class StretchEncoder:
    """Token ids of texts, with each distinct piece of text encoded once.

    A stretch that was not met before is split by the vocabulary's pattern, and
    the merges of the tokenizer file are applied to its new pieces, spelled in
    the characters that stand for their bytes.  The first `remembered` stretches
    and pieces, among which are all common ones, are kept; later ones are
    forgotten after the call that met them.
    """

    def __init__(self, tokenizer_file: str, spaced: bool, remembered: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        whole = Tokenizer.from_file(tokenizer_file)
        self._normalizer, self._merges = whole.normalizer, Tokenizer(whole.model)
        self._stretches = spaced_stretches if spaced else bare_stretches
        self._split = regex.compile(WITH_SPACE if spaced else WITHOUT_SPACE).findall
        self._known: dict[str, bytes] = {"": b""}
        self._remembered = remembered

    def _pieces(self, stretch: str) -> list[str]:
        return self._split(stretch if self._normalizer is None or stretch.isascii() and stretch.islower() else self._normalizer.normalize_str(stretch))

    def _merge(self, pieces: list[str]) -> Iterator[bytes]:
        spelled = [p.encode("utf-8", "surrogatepass").decode("latin-1").translate(_CHARACTER_OF) for p in pieces]
        groups = [spelled[i:i + 1000] for i in range(0, len(spelled), 1000)]
        for group, found in zip(groups, self._merges.encode_batch(groups, is_pretokenized=True, add_special_tokens=False)):
            data = np.array(found.ids, dtype="<u4").tobytes()
            ends = (4 * np.searchsorted(np.array(found.word_ids), np.arange(len(group) + 1))).tolist()
            yield from (data[a:b] for a, b in zip(ends[:-1], ends[1:]))

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        cut = [self._stretches(t) for t in texts]
        held = self._known
        split = {s: self._pieces(s) for s in set().union(*cut) if s not in held}
        pieces = [p for p in set().union(*split.values()) if p not in held]
        new = dict(zip(pieces, self._merge(pieces)))
        for stretch, parts in split.items():
            new[stretch] = b"".join([new[p] if p in new else held[p] for p in parts])
        if len(held) + len(new) <= self._remembered:
            held.update(new)
            return [b"".join(map(held.__getitem__, parts)) for parts in cut]
        return [b"".join([new[s] if s in new else held[s] for s in parts]) for parts in cut]


_encoders: dict[tuple, StretchEncoder] = {}


def encoder_of(tokenizer_file: str, spaced: bool, remembered: int = REMEMBERED) -> StretchEncoder:
    """One encoder for all tasks that a Python worker runs.

    spaced says that tokens hold the space before a word; else white space gives no tokens.
    """
    key = (tokenizer_file, spaced)
    if key not in _encoders:
        _encoders[key] = StretchEncoder(tokenizer_file, spaced, remembered)
    return _encoders[key]


def runs(column: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) of whole rows with about most_bytes together; a null is an empty text."""
    texts = pc.fill_null(column, "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        taken = sizes[first - 1] if first else 0
        last = max(int(np.searchsorted(sizes, taken + most_bytes, side="right")), first + 1)
        yield first, texts[first:last].to_pylist()
        first = last
