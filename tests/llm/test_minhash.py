"""Near-duplicate groups by word shingles against a comparison of all pairs."""

import random
import re

import numpy as np

from reviewsense.llm import minhash
from tests.llm.test_simhash import groups


def shingles(text, width=5):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    w = [x for x in re.split(r"[ \t-\r]+", lower) if x]
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def alike(a, b):
    return bool(a) and 100 * len(a & b) >= 85 * len(a | b)


def sample(rng):
    vocabulary = ["".join(rng.choices("abcdeÉü", k=5)) for _ in range(300)]
    rows = [(0, None), (1, ""), (2, "one two"), (3, "ONE\ttwo "), (4, " \t\n"), (5, "É é"), (6, "x " * 70000), (7, "one two three")]
    for i in range(10, 120):
        if i % 4 and i > 12:
            w = rng.choice(rows[8:])[1].split()
            w[rng.randrange(len(w))] = "changed"
        else:
            w = rng.choices(vocabulary, k=rng.choice([60, 200]))
        rows.append((i, " ".join(w)))
    return rows


def test_documents_get_the_least_id_they_reach(make_docs):
    rows = sample(random.Random(3))
    sets = {i: shingles(t) for i, t in rows}
    root = groups(sorted(sets), lambda a, b: alike(sets[a], sets[b]))
    found = minhash.near_duplicates(make_docs([*rows, (2, "one two")]).withColumnRenamed("lang", "family"))
    want = [(i, len(sets[i]), root[i], root[i] == i) for i, _ in rows]
    assert sorted(map(tuple, found.collect())) == sorted([*want, want[2]])
    assert 20 < len(set(root.values())) < len(root) - 20


def test_a_family_dealt_to_many_tasks_gives_the_same_groups(make_docs, monkeypatch):
    docs = make_docs(sample(random.Random(4)))
    whole = sorted(map(tuple, minhash.near_duplicates(docs).collect()))
    monkeypatch.setattr(minhash, "FAMILY_BYTES", 2000)
    assert sorted(map(tuple, minhash.near_duplicates(docs).collect())) == whole


def test_rows_without_an_id_take_part(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(None, text), (None, "alone"), (5, text + " more"), (9, text)], "doc_id long, text string")
    found = sorted(map(tuple, minhash.near_duplicates(docs).collect()), key=repr)
    assert found == sorted([(None, 46, 5, False), (None, 1, None, True), (5, 47, 5, True), (9, 46, 5, False)], key=repr)
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_agree_as_often_as_sets():
    rng = np.random.default_rng(5)
    both, one, other = (rng.integers(0, 1 << 63, n, np.uint64) for n in (1700, 150, 150))
    a, b = np.append(both, one), np.append(both, other)
    least = minhash.signatures(np.append(a, b), np.array([0, len(a)]))
    assert abs((least[0] == least[1]).mean() - 0.85) < 0.08
