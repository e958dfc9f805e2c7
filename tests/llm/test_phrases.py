"""Collocations against a count of every phrase."""

import random
import re
from collections import Counter, defaultdict

from reviewsense.llm import phrases


def plain_collocations(rows, longest, least, top):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            w = tuple(x for x in re.split(r"[ \t]+", piece) if x)
            n[lang] += len(w)
            f.update((lang, w[i : i + m]) for m in range(1, longest + 1) for i in range(len(w) - m + 1))
    within = defaultdict(int)
    for (lang, w), a in f.items():
        for i in range(len(w)):
            for j in range(i + 1, len(w) + 1):
                if j - i < len(w):
                    within[lang, w[i:j]] = max(within[lang, w[i:j]], a)
    found = defaultdict(list)
    for (lang, w), a in f.items():
        if len(w) > 1 and a >= least and within[lang, w] < a:
            cuts = [(1000 * a * n[lang] // (f[lang, w[:k]] * f[lang, w[k:]]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            found[lang].append((-score, -a, " ".join(w).encode(), f[lang, w[:k]], f[lang, w[k:]]))
    return [
        (lang, place, p.decode(), -a, left, right, n[lang], -score)
        for lang, some in found.items()
        for place, (score, a, p, left, right) in enumerate(sorted(some)[:top], 1)
    ]


def test_phrases_are_counted_and_ranked_exactly(spark, monkeypatch):
    monkeypatch.setattr(phrases, "COUNTS_AT_ONCE", 200)
    rng = random.Random(9)
    words = ["New", "york", "é", "the", "of", "x-y", "Ünder", "a"]
    rows = [(None, "en"), ("", None), (" \t\n..", "en"), ("new york " * 5000, "en"), ("the\ttwo  words\rand a.b", None)]
    for _ in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(60))
        rows.append((text + "on the other hand of it", rng.choice(["en", "en", "de", None])))
    rows += rows[-20:]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, chunk int").repartition(5)
    for longest, least, top in ((5, 20, 40), (3, 25, 2000)):
        got = phrases.collocations(docs, longest, least, top).collect()
        assert sorted(map(tuple, got)) == sorted(plain_collocations(rows, longest, least, top))
        assert len(got) > 35
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_may_pass_64_bits(spark):
    cuts = spark.createDataFrame([(3 * 10**12, 10**15, 7 * 10**12, 9 * 10**12)], "a long, n long, l long, r long")
    assert phrases.scored(cuts).first()["score"] == 1000 * 3 * 10**12 * 10**15 // (63 * 10**24)
