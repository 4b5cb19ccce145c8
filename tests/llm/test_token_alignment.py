"""Token alignment against encoding every whole text and comparing byte offsets one by one."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sheetwise.llm import token_alignment
from sheetwise.llm.token_alignment import align_tokenizers, byte_alphabet

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def aligned_groups(text, a_model, b_model):
    """The groups of one text as (ids of a, ids of b), or nothing where the bytes differ."""
    if not text:
        return []
    alphabet, want = byte_alphabet(), (" " + text).encode()
    a = a_model.encode(" " + text, add_special_tokens=False).ids
    b = b_model.encode(text)
    bytes_a = [bytes(alphabet[c] for c in a_model.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i)
               else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if b"".join(bytes_a) != want or b"".join(bytes_b) != want:
        return []
    ends_a = [sum(map(len, bytes_a[:k + 1])) for k in range(len(a))]
    ends_b = [sum(map(len, bytes_b[:k + 1])) for k in range(len(b))]
    shared, groups, last = sorted(set(ends_a) & set(ends_b)), [], 0
    for end in shared:
        groups.append(([i for i, e in zip(a, ends_a) if last < e <= end], [i for i, e in zip(b, ends_b) if last < e <= end]))
        last = end
    return groups


@pytest.mark.parametrize("block", [token_alignment.BLOCK_CHARS, 40])
def test_measures_match_whole_texts(spark, make_docs, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", block)
    monkeypatch.setattr(token_alignment, "KNOWN_PIECES", 300_000 if block > 40 else 30)
    rng = random.Random(1)
    texts = [None, "", " ", "  ", "a ", " a", "a  b\n c\t d  ", "x▁y", "<|endoftext|> <s> </s><unk>", "   b 　 c", "\r\n \x1c \x00",
             "it's don't  I'LL", "12345 678,90", "======== ====", "日本語 テキスト です", "ＡＢ ﬁ é é 🙂🙂", "Straße\u0085 x", "<0x41> <0x0A>"]
    words = ["alpha", "Beta", "gamma-delta", "x9Fq3", "the", "naïve", "token", "ization", "\n", "  ", "(see", "p. 4)"]
    texts += [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(40)]
    texts += [texts[-1]] * 30 + ["the the " * 3000]
    a_model, b_model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    groups = [aligned_groups(t, a_model, b_model) for t in texts]
    links = [[(x, y) for left, right in one for x in left for y in right] for one in groups]
    counts, best = Counter(p for one in links for p in set(one)), defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    want = {}
    for k, (one, pairs) in enumerate(zip(groups, links)):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in one)
        want[k] = (sum(len(x) for x, _ in one), sum(len(y) for _, y in one), len(one), len(pairs),
                   sum(counts[p] == best[p[0]] for p in pairs), sum(counts[p] for p in pairs),
                   hashlib.sha256(text.encode()).hexdigest() if one else "")
    got = {r["doc_id"]: tuple(r)[1:] for r in align_tokenizers(spark, make_docs(texts), *FILES).collect()}
    assert got == want
    assert not want[7][0] and want[8][0]


def test_rows_without_an_id_and_empty_tables(spark, make_docs):
    docs = make_docs(["a b"] * 2 + [None], [None, 3, None])
    rows = sorted((r["n_a"], r["count_sum"]) for r in align_tokenizers(spark, docs, *FILES).collect())
    assert rows == [(0, 0), (2, 4), (2, 4)]
    assert align_tokenizers(spark, docs.where("false"), *FILES).count() == 0


def test_pieces_share_an_input_of_the_byte_level_tokenizer():
    aligner = token_alignment.Aligner(*FILES)
    pieces = [f" word{k}x" for k in range(3000)] + [" end\n", " <|endoftext|>", " \u3000b", "  "]
    want = [aligner._a.encode(p, add_special_tokens=False).ids for p in pieces]

    class Counted:
        inputs = 0

        def encode(self, text, tokenizer=aligner._a, **options):
            self.inputs += 1
            return tokenizer.encode(text, **options)

        def encode_batch_fast(self, texts, tokenizer=aligner._a, **options):
            self.inputs += len(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    aligner._a = counted = Counted()
    aligner.learn(pieces)
    assert counted.inputs < 10
    assert aligner._facts[::4].tolist() == list(map(len, want))
