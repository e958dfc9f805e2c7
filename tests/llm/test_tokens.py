"""Token files and token counts against the tokenizers library."""

import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reviewsense.llm import token_counts, token_files, wavelet

ODD = [
    None, "", " ", "  \n\t", "One two", "don't  we'll\n\n it's", "a<|endoftext|> b <|startoftext|>c", "é É ñ ΣΑΣ ß 東京 　x y",
    "a ́b é", "aaaaaaaaaaaaa aaa\n b", "\x1c\x1d z\x85q \x0bk\x0c", "12345 3.14 +1 (5)", "x" * 3000, "🙂🙂 ok!!!???", "a\r\nb \r\n c ", "İstanbul ǅ",
]


def model(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name)) as f:
        return f.read()


@pytest.fixture(scope="module")
def rows(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    given = [tuple(r) for r in table.collect()]
    rng = random.Random(9)
    noise = ["".join(rng.choices("ab1é' .\n\t!<|>", k=rng.randint(1, 60))) for _ in range(300)]
    return given + [(10_000 + i, t) for i, t in enumerate(ODD + noise)]


def test_files_give_the_tokenizers_ids(spark, make_docs, scratch, rows, monkeypatch):
    text = model("word_bpe_49k.json")
    mixed = rows[:]
    random.Random(1).shuffle(mixed)
    index = token_files.write_token_files(make_docs(mixed), text, f"file://{scratch}/tokens")
    got = [tuple(r) for r in token_files.read_token_files(index).orderBy("doc_id").collect()]
    tokenizer, start, want = Tokenizer.from_str(text), 0, []
    for i, t in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want
    none = token_files.write_token_files(make_docs([]), text, f"file://{scratch}/none")
    assert token_files.read_token_files(none).count() == 0


def test_ids_are_held_in_the_narrowest_type():
    encoder = token_files.WordEncoder(model("word_bpe_49k.json"))
    tokens, lengths = encoder.encode(pa.array(["One two", None]), 1)
    assert encoder.bits == 16 and tokens.itemsize == 2
    assert lengths.sum() == len(tokens) and tokens[-1] == 1


def test_wavelet_queries_match_the_tokens(monkeypatch):
    monkeypatch.setattr(wavelet, "BLOCK", 64)
    rng = np.random.default_rng(3)
    for n in (0, 1, 64, 500):
        tokens = rng.choice([0, 1, 5, 6, 900, 1023], n).astype(np.uint32)
        docs = pa.table({"doc_id": [1], "n_tokens": [n]})
        out = io.BytesIO()
        wavelet.write_wavelet(out, tokens, docs, 10)
        out.seek(0)
        file = wavelet.WaveletFile(out)
        assert file.tokens().tolist() == tokens.tolist() and file.docs() == docs
        assert [file.access(i) for i in range(n)] == tokens.tolist()
        for token in (0, 5, 7, 1023, 5000):
            places = np.flatnonzero(tokens == token).tolist()
            assert file.count(token) == len(places)
            assert [file.select(token, k) for k in range(len(places))] == places
            assert [file.rank(token, i) for i in range(0, n + 1, 7)] == [sum(p < i for p in places) for i in range(0, n + 1, 7)]


def test_counts_match_the_tokenizer(make_docs, rows, monkeypatch):
    text = model("byte_bpe_50k.json")
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 1000)
    tokenizer = Tokenizer.from_str(text)
    got = sorted(map(tuple, token_counts.token_counts(make_docs(rows), text).collect()))
    want = []
    for i, t in rows:
        n = len(tokenizer.encode(t or "", add_special_tokens=False).ids)
        want.append((i, len((t or "").encode()), n, n > 1024))
    assert got == sorted(want)
    counter = token_counts.TokenCounter(text)
    assert counter.count([t or "" for _, t in rows]) == [w[2] for w in want]
