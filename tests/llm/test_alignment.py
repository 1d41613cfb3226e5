import hashlib
import os
from collections import Counter
from itertools import accumulate

import sentencepiece
from tokenizers import Tokenizer

from churnwise.llm import alignment
from churnwise.llm.encoding import byte_characters


def _expected(rows: list[tuple], a_file: str, b_file: str) -> list[tuple]:
    """Token by token, with the whole libraries."""
    first, second = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    first.encode_special_tokens = True
    back = {c: b for b, c in byte_characters().items()}

    def aligned(text):
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(back[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != b" " + text.encode() or b"".join(b_bytes) != b" " + text.encode():
            return None
        ends = [{end: i for i, end in enumerate(accumulate(map(len, parts)))} for parts in (a_bytes, b_bytes)]
        cuts = sorted(ends[0].keys() & ends[1].keys())
        groups, x, y = [], 0, 0
        for cut in cuts:
            groups.append((a[x:ends[0][cut] + 1], b[y:ends[1][cut] + 1]))
            x, y = ends[0][cut] + 1, ends[1][cut] + 1
        return a, b, groups, [(g[0][-1], g[1][-1]) for g in groups]

    found = [(i, aligned(t)) for i, t in rows]
    counts = Counter(link for _, f in found if f for link in f[3])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    out = []
    for i, f in found:
        if f is None:
            out.append((i, 0, 0, 0, 0, 0, 0, ""))
            continue
        a, b, groups, links = f
        listed = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((i, len(a), len(b), len(groups), len(links), sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links),
                    hashlib.sha256(listed.encode()).hexdigest()))
    return sorted(out, key=repr)


def _found(docs, a_file, b_file):
    found = alignment.align(docs, a_file, b_file)
    return sorted((tuple(r) for r in found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()), key=repr)


def test_alignment_equals_a_token_by_token_one(spark, odd_docs, no_docs, tokenizers_folder):
    files = [os.path.join(tokenizers_folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    # Made up for the test: a piece that stands for a space, strings of special tokens, white space in odd places.
    texts = ["a▁b", "<s> <|endoftext|> </s> <0x41>", "  two  spaces ", "\ta\r\nb\n\n", "ﬁ ½ ①", "中文 😀😀 ré", "x" * 3000, " ", "don't re-read it's", "\0 \x85  "]
    docs = odd_docs.select("doc_id", "text", "name").union(spark.createDataFrame([(100 + i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, name string"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert _found(docs, *files) == _expected(rows, *files)
    assert alignment.align(no_docs, *files).count() == 0


def test_partitions_do_not_change_the_result(odd_docs, tokenizers_folder):
    files = [os.path.join(tokenizers_folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    whole = _found(odd_docs, *files)
    assert _found(odd_docs.repartition(7), *files) == whole
