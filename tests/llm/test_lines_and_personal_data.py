"""Repeated lines against brute force; personal data against plain patterns."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from reviewsense.llm import line_dedup, personal_data
from reviewsense.llm.spans import span_digest
from reviewsense.llm.tagger import Tagger


@pytest.mark.parametrize("crowd", [2, 30, line_dedup.CROWD])
def test_lines_that_match_an_earlier_one(make_docs, monkeypatch, crowd):
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    rng = random.Random(13)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "the"]
    lines = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 4, 5, 12, 30]))) for _ in range(60)]
    for _ in range(160):  # near copies, also of near copies
        w = rng.choice(lines).split()
        w[rng.randrange(len(w))] = rng.choice(vocabulary)
        lines.append(" ".join(w + rng.choices(vocabulary, k=rng.randint(0, 2))))
    rng.shuffle(lines)
    rows = [(i, "\n".join(rng.choices([*lines, "", " \t"], k=rng.randint(1, 6)))) for i in range(70)]
    rows += [(100, None), (101, ""), (102, "THE the\nthe"), (103, "\n".join(["a b c d e"] * 3000))]
    want, seen = {}, []
    for i, text in rows:
        gone, n = [], 0
        for k, line in enumerate((text or "").lower().split("\n")):
            w = frozenset(line.split())
            if w:
                n += 1
                if any(5 * len(w & s) >= 4 * len(w | s) for s in seen):
                    gone.append(k)
                if w not in seen:
                    seen.append(w)
        want[i] = (n, len(gone), gone)
    docs = make_docs(rows)
    got = {r["doc_id"]: tuple(r)[1:] for r in line_dedup.repeated_lines(docs).collect()}
    assert got == want
    cut = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(docs.withColumnRenamed("lang", "cut_id")).collect()}
    assert cut == {i: t if not want[i][1] else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in want[i][2]) for i, t in rows}
    assert line_dedup.repeated_lines(make_docs([])).count() == 0


def test_equal_words_have_equal_hashes_wherever_they_stand():
    texts = ["b a", None, "", "a\n\n\x00 \x00\x00\tA", "é" * 300_000 + " a " + "x " * 40_000, "\n"]
    owner, number, size, found = line_dedup.read_lines(pa.array(texts))
    words = " ".join(t or "" for t in texts).lower().encode().split()
    assert list(zip(owner, number, size)) == [(0, 0, 2), (3, 0, 1), (3, 2, 3), (4, 0, 40_002)]
    assert len(set(zip(words, found))) == len(set(words)) == len(set(found))


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: personal_data._number(t)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(re.sub("[^0-9]", "", t)) <= 15),
}


def test_base_spans_match_plain_patterns(make_docs):
    rng = random.Random(14)
    parts = ["a", "b.c", "@", "x.de", "%", ".", "-", " ", "+1", "(", ")", "12", "255", "4111 1111 1111 1111", "1.2.3.4", "555", "é", "\n", "0"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 30)))) for i in range(1500)]
    rows += [(5000, None), (5001, ""), (5002, "a" * 200_000), (5003, "1" * 3_000), (5004, "a@b.c%d@e.f")]
    got = {r["doc_id"]: r for r in span_digest(personal_data.personal_data(make_docs(rows), 100), personal_data.KINDS).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        if i == 5002:
            continue
        found = [(m.start(), list(PLAIN).index(k), f"{k}:{m.start()}:{m.end()}", k) for k, (p, ok) in PLAIN.items() for m in re.finditer(p, text or "") if ok(m[0])]
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(x[2] for x in sorted(found)).encode()).hexdigest(), text
        assert [got[i][f"n_{k}"] for k in PLAIN] == [sum(x[3] == k for x in found) for k in PLAIN]


def test_training_texts_hold_rare_kinds_and_no_copies(make_docs):
    # addresses and numbers are made up for the test
    rare = ["write to a.b@mail.example.com", "call +1 (212) 555-0100", "from 10.1.2.3", "pay 4111 1111 1111 1111"]
    plain = [f"{i} of {i + 7}" for i in range(3000)]
    texts = [*plain, *rare, *["copied 5 times"] * 900, "no clue", None]
    got = personal_data.training_texts(make_docs(list(enumerate(texts))), 40)
    assert len(got) == len(set(got)) == 40 and set(rare) < set(got)
    assert personal_data.training_texts(make_docs([(1, "no clue")]), 40) == []


def test_stretches_do_not_cut_long_addresses():
    # the addresses are made up for the test
    for address in ("info@müller-und-söhne-maschinenbau.example", "the.whole.sales.department.of.müller @ söhne-und-töchter-maschinenbau.example"):
        text = f"{'so ' * 30}{address}{' so' * 30}"
        (a, b), = personal_data.stretches(text)
        assert address in text[a:b] and len(text[a:b]) <= len(address) + 48
    assert personal_data.stretches("x" * 90 + "1" + "y" * 90 + " 2" + " z" * 40 + "3") == [(0, 206), (239, 264)]


def test_tagged_ip_addresses_hold_four_small_numbers():
    # the addresses are made up for the test
    assert all(personal_data.plausible("ip", t) for t in ("10[.]1[.]2[.]255", "10 . 1 . 2 . 3"))
    assert not any(personal_data.plausible("ip", t) for t in ("10. 1.2", "10. 1.2.256", "1. 2.3.4.5", "1. 2.3." + "9" * 5000, ""))


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    tagger = Tagger.new(3, np.array([[1, 1, 0], [1, 1, 1], [1, 1, 1]], bool), hidden=3)
    tagger.weights = {k: w.astype(np.float64) for k, w in tagger.weights.items()}
    x, y = rng.integers(0, 98, (2, 5)), np.array([[0, 1, 2, 2, 0], [1, 0, 0, 1, 2]])
    _, grads = tagger.gradients(x, y)
    for name, w in tagger.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), w.shape)
        kept, losses = w[at], []
        for step in (1e-2, -1e-2):
            w[at] = kept + step
            losses.append(tagger.gradients(x, y)[0])
        w[at] = kept
        assert abs((losses[0] - losses[1]) / 2e-2 - grads[name][at]) < 2e-3 + 0.02 * abs(grads[name][at]), name


def test_tagger_finds_numbers_without_country_code():
    # names, addresses and numbers are made up for the test
    rng = random.Random(15)
    words = lambda n: " ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 7))) for _ in range(n))
    phone = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    make = [lambda: f"+1 {phone()}", lambda: f"{words(1)}.{rng.randint(1, 99)}@mail.example.com", lambda: "Version 2.0.", lambda: f"{rng.randint(1, 99)}.{rng.randint(1, 250)}.3.{rng.randint(1, 250)}"]
    texts = [f"{words(12)} {rng.choice(make)()} {words(12)}" for _ in range(400)]
    tagger = personal_data.train([(t, personal_data.base_spans(t)) for t in texts])
    held_out = [f"{words(20)} {phone()} {words(20)}" for _ in range(100)]
    found = [[t[a:b] for _, a, b, _ in s] for t, s in zip(held_out, personal_data.personal_spans(held_out, tagger))]
    right = sum(re.search(r"\(.*[0-9]", t)[0] in f for t, f in zip(held_out, found))
    clean = [f"{words(20)} {n} {words(20)}" for n in ("Version 3.0.", "in 1999,", "12 of 40", "3.14")]
    assert right >= 80
    assert personal_data.personal_spans(clean, tagger) == [[]] * 4
