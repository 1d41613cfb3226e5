import base64
import os
import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from churnwise.llm.encoding import WITH_SPACE, StretchEncoder

LETTERS = [*"ab'sZé 中é ​    \n\r\t\x1c\x85\0 19٣²Ⅷ<|>-_.😀İ", "'re", "'ll", "  ", "\n\n", ' "', "<|endoftext|>"]


def _texts() -> list[str]:
    """Made up for the test: characters that tokenizers split in unusual places."""
    draw = random.Random(3)
    return ["", *("".join(draw.choices(LETTERS, k=draw.randrange(60))) for _ in range(5000))]


def _ids(file: str, spaced: bool, texts: list[str]) -> list[list[int]]:
    return [np.frombuffer(ids, "<u4").tolist() for ids in StretchEncoder(file, spaced).ids(texts)]


def test_byte_level_ids_equal_those_of_the_rank_file(tokenizers_folder):
    with open(os.path.join(tokenizers_folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=WITH_SPACE, mergeable_ranks=ranks, special_tokens={})
    texts = _texts()
    assert _ids(os.path.join(tokenizers_folder, "byte_bpe_50k.json"), True, texts) == [plain.encode_ordinary(t) for t in texts]


def test_word_ids_equal_those_of_the_whole_tokenizer(tokenizers_folder):
    file, texts = os.path.join(tokenizers_folder, "word_bpe_49k.json"), _texts()
    whole = Tokenizer.from_file(file)
    whole.encode_special_tokens = True
    assert _ids(file, False, texts) == [found.ids for found in whole.encode_batch(texts, add_special_tokens=False)]
