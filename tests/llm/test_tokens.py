"""Token operators against direct use of the tokenizers library on small and odd texts."""

from __future__ import annotations

import math
import os
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sheetwise.llm import packing
from sheetwise.llm.packing import pack_documents
from sheetwise.llm.rans import FrequencyTable
from sheetwise.llm.token_files import read_token_files, write_token_files
from sheetwise.llm.token_lengths import length_histogram, length_quantile, truncated_totals
from sheetwise.llm.tokens import TokenEncoder

TEXTS = ["The cat's hat, isn't it?", None, "", "  two  spaces \n\n\t tab\r\n", "nb sp　wide \t x", "a<|endoftext|> b",
         "same text", "same text", "É́ 東京 naïve 12,345.67 ***!!!", "word " * 9000, "x" * 5000, "\x1c\x85 odd", "'S 'll We'RE"]


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_of(name, text):
    return Tokenizer.from_file(file(name)).encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_whole_text_encoding(name):
    encoder, plain = TokenEncoder(file(name)), Tokenizer.from_file(file(name))

    @settings(max_examples=150, deadline=None)
    @given(st.lists(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t'.,sStTàé1  ")))))
    def check(texts):
        got = [ids[bounds[i]: bounds[i + 1]].tolist()
               for _, ids, bounds in encoder.encode(pa.array(texts, pa.string())) for i in range(len(bounds) - 1)]
        assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]

    check()
    check_odd = [ids[bounds[i]: bounds[i + 1]].tolist()
                 for _, ids, bounds in encoder.encode(pa.array(TEXTS, pa.string())) for i in range(len(bounds) - 1)]
    assert check_odd == [ids_of(name, t) for t in TEXTS]


class CountedInputs:
    """A tokenizer that counts its inputs."""

    def __init__(self, tokenizer):
        self.tokenizer, self.inputs = tokenizer, 0

    def encode(self, text, **options):
        self.inputs += 1
        return self.tokenizer.encode(text, **options)

    def encode_batch_fast(self, texts, **options):
        self.inputs += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_new_words_share_an_input():
    encoder = TokenEncoder(file("word_bpe_49k.json"))
    encoder._tokenizer = CountedInputs(encoder._tokenizer)
    text = " ".join(f"word{k}x" for k in range(5000))
    [(_, ids, _)] = encoder.encode(pa.array([text]))
    assert ids.tolist() == ids_of("word_bpe_49k.json", text)
    assert encoder._tokenizer.inputs < 10


def test_counting_terms_takes_little_memory():
    lists = [np.random.default_rng(k).integers(0, 300, 1000).astype("<u2") for k in range(1000)]
    tracemalloc.start()
    doc, term, count = packing._term_counts(lists)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25 * 1_000_000  # bytes for each token
    wide = packing._term_counts([x.astype("<u4") for x in lists])
    assert all((a == b).all() for a, b in zip((doc, term, count), wide)) and count.sum() == 1_000_000


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 60_000), max_size=3000), st.integers(1, 400))
def test_coder_round_trip(few, times):
    ids = np.array(few * times, dtype=np.int64)[:400_000]
    table = FrequencyTable(*np.unique(np.append(ids, 7), return_counts=True))
    block = table.encode(ids)
    assert (table.decode(block) == ids).all()
    parts = [table.decode(block, k) for k in range(-(-len(ids) // (256 * min(1024, max(1, len(ids) // 256)))))]
    assert (np.concatenate([ids[:0], *parts]) == ids).all()


def test_damaged_block_is_refused():
    table = FrequencyTable(np.arange(50), np.arange(50) + 1)
    block = bytearray(table.encode(np.arange(50)))
    block[-1] ^= 1
    with pytest.raises(ValueError):
        table.decode(bytes(block))


def test_token_files_round_trip(spark, make_docs, tmp_path):
    ids = [5, None, 3, 11, 9, 40, 41, 2, 77, 1, 0, 90, 91]
    write_token_files(spark, make_docs(TEXTS, ids), str(tmp_path / "ids"), file("byte_bpe_50k.json"), end_id=2)
    got = {r["doc_id"]: r for r in read_token_files(spark, str(tmp_path / "ids")).collect()}
    start = 0
    for doc, text in sorted(zip(ids, TEXTS), key=lambda x: -1 if x[0] is None else x[0]):
        want = ids_of("byte_bpe_50k.json", text) + [2]
        row = got.pop(doc)
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(want), crc(want))
        assert np.frombuffer(row["ids"], "<u4").tolist() == want
        start += len(want)
    assert not got


def test_token_files_of_an_empty_table(spark, make_docs, tmp_path):
    write_token_files(spark, make_docs(["a"]).where("false"), str(tmp_path / "ids"), file("byte_bpe_50k.json"), end_id=2)
    assert read_token_files(spark, str(tmp_path / "ids")).count() == 0


def test_histogram_answers_every_limit(spark, make_docs):
    sizes = [len(ids_of("byte_bpe_50k.json", t)) for t in TEXTS]
    histogram = length_histogram(spark, make_docs(TEXTS), file("byte_bpe_50k.json")).cache()
    rows = {r["n_tokens"]: r for r in histogram.collect()}
    assert sorted(rows) == sorted(set(sizes))
    for n, row in rows.items():
        assert row["documents"] == sizes.count(n)
        assert row["documents_from"] == sum(s >= n for s in sizes)
        assert row["tokens_from"] == sum(s for s in sizes if s >= n)
        assert row["truncated_total"] == sum(min(s, n) for s in sizes)
        assert row["share_up_to"] == pytest.approx(sum(s <= n for s in sizes) / len(sizes))
    for row in truncated_totals(histogram, [0, 3, 100, 10**6]).collect():
        assert row["cut"] == sum(s > row["context_limit"] for s in sizes)
        assert row["tokens"] == sum(min(s, row["context_limit"]) for s in sizes)
    assert length_quantile(histogram, 0.5).first()[0] == sorted(sizes)[len(sizes) // 2]


def test_packing_holds_every_token_once(spark, make_docs):
    texts = TEXTS + [f"{topic} {k} " * 60 for k in range(40) for topic in ("apple pie", "steel bridge")]
    pieces = pack_documents(spark, make_docs(texts), file("word_bpe_49k.json"), end_id=1, with_ids=True).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert (len(ids), crc(ids)) == (p["length"], p["ids_crc32"])
        documents[p["doc_id"]].append((p["start"], ids, p["doc_tokens"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"], p["doc_id"]))
    for k, text in enumerate(texts):
        want, parts = ids_of("word_bpe_49k.json", text) + [1], sorted(documents[k])
        assert [i for _, ids, _ in parts for i in ids] == want
        assert all(total == len(want) for *_, total in parts)
        assert [start for start, *_ in parts] == np.cumsum([0] + [len(ids) for _, ids, _ in parts])[:-1].tolist()
    for parts in sequences.values():
        parts.sort()
        total = sum(length for _, length, _ in parts)
        assert [offset for offset, *_ in parts] == np.cumsum([0] + [length for _, length, _ in parts])[:-1].tolist()
        assert total <= 2048 and total & (total - 1) == 0
    left = {k: len(ids_of("word_bpe_49k.json", t)) + 1 for k, t in enumerate(texts)}
    score = plain_bm25([ids_of("word_bpe_49k.json", t) + [1] for t in texts])
    for k in left:
        left[k] %= 2048
    compared = 0
    for _, parts in sorted(sequences.items()):
        if len(parts) == 1 and parts[0][1] == 2048:
            continue  # a window of one document's own tokens
        if sum(length for _, length, _ in parts) < 2048:
            break  # the shard's rest
        seed = parts[0][2]
        for _, length, doc in parts:
            if doc != seed:
                others = [score(seed, k) for k, n in left.items() if n and k != seed]
                assert score(seed, doc) == pytest.approx(max(others))
                compared += 1
            left[doc] -= length
    assert compared > 20


def plain_bm25(lists):
    """score(seed, doc): how well a document answers the seed's distinct tokens."""
    holding = Counter(t for one in lists for t in set(one))
    mean, counts = sum(map(len, lists)) / len(lists), [Counter(one) for one in lists]

    def score(seed, doc):
        norm = 1.2 * (0.25 + 0.75 * len(lists[doc]) / mean)
        return sum(math.log(1 + (len(lists) - holding[t] + 0.5) / (holding[t] + 0.5)) * 2.2 * counts[doc][t] / (counts[doc][t] + norm)
                   for t in counts[seed])
    return score


def test_similar_documents_meet_in_one_of_many_shards(spark, make_docs, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 1 << 13)
    rng = np.random.default_rng(4)
    topics = [["".join(rng.choice(list("abcdefghijklmnoprstuvw"), 6)) for _ in range(30)] for _ in range(40)]
    texts = [" ".join(rng.choice(topics[k % 40], 40)) for k in range(40 * 24)] + ["the same words again " * 10] * 900
    encoded = Tokenizer.from_file(file("word_bpe_49k.json")).encode_batch(texts, add_special_tokens=False)
    pieces = pack_documents(spark, make_docs(texts), file("word_bpe_49k.json"), end_id=1, window=512).collect()
    assert sum(p["length"] for p in pieces) == sum(len(e.ids) + 1 for e in encoded)
    shards, sequences = defaultdict(int), defaultdict(list)
    for p in pieces:
        shards[p["sequence_id"] >> 32] += p["length"]
        if p["doc_id"] < 960:
            sequences[p["sequence_id"]].append((p["doc_id"] % 40, p["length"]))
    assert len(shards) > 10 and max(shards.values()) < 4 << 13
    same = sum(max(sum(n for t, n in parts if t == topic) for topic, _ in parts) for parts in sequences.values())
    assert same > 0.7 * sum(n for parts in sequences.values() for _, n in parts)


def test_packing_of_an_empty_table(spark, make_docs):
    assert pack_documents(spark, make_docs(["a"]).where("false"), file("word_bpe_49k.json"), end_id=1).count() == 0
