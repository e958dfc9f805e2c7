"""Long and unusual texts take time in proportion to their length (all texts are made up for the test)."""

import os
import random
import re
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from reviewsense.llm import personal_data, secrets
from reviewsense.llm.tagger import Tagger
from reviewsense.llm.token_counts import TokenCounter


@pytest.fixture(scope="module")
def tagger():
    made = Tagger.new(9, personal_data.allowed_moves())
    made.weights["move"] = np.random.default_rng(1).normal(size=(9, 9)).astype(np.float32)
    return made


@pytest.fixture(scope="module")
def byte_model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as model:
        return model.read()


def seconds(work):
    start = time.monotonic()
    work()
    return time.monotonic() - start


def test_secrets_of_a_run_of_host_names():
    assert seconds(lambda: secrets.text_secrets("see: " + "a." * 500_000)) < 10


def test_endpoints_are_those_of_one_pattern():
    plain = re.compile(r"(?:[a-z][a-z0-9+.-]{1,19}://[^\s\"'<>]{4,})|(?:\b[a-z0-9-]+(?:\.[a-z0-9-]+)+:[0-9]{2,5}\b)")
    rng = random.Random(2)
    parts = ["a", "b-", "-", ".", "..", ":80", ":8", ":443", " ", "X", "ht", "http://", "_", "/", ":"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert sorted(secrets.endpoints(text)) == sorted(m.span() for m in plain.finditer(text))


def test_tokens_of_one_very_long_word(byte_model):
    rng, counter, library = random.Random(3), TokenCounter(byte_model), Tokenizer.from_str(byte_model)
    word = "".join(rng.choices("etaoinshrdlucmfwypvbgkjqxzEé", k=1_000_000))
    assert seconds(lambda: counter.count([word])) < 60
    texts = [word[:50_000], "aaaa" * 1000, "ab" * 3000 + " x", "é" * 5000, "no " + word[:3001]]
    assert counter.count(texts) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_personal_data_in_a_text_of_numbers(tagger):
    rng = random.Random(4)
    text = " ".join(str(rng.randrange(10 ** rng.randint(1, 7))) for _ in range(50_000))
    short = seconds(lambda: personal_data.personal_spans([text[: len(text) // 4]], tagger))
    assert seconds(lambda: personal_data.personal_spans([text], tagger)) < 8 * short + 5


def test_long_rows_are_decoded_as_short_ones(tagger):
    scores = np.random.default_rng(5).normal(size=(5, 500, 9)).astype(np.float32)
    lengths = np.array([500, 499, 1, 22, 23])
    for a, b in zip(tagger.decode(scores, lengths), tagger.decode_blocks(scores, lengths)):
        assert a.tolist() == b.tolist()
