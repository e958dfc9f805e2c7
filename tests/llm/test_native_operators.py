"""Mixing, line quality and benchmark overlaps against plain Python versions."""

import random
import re
from itertools import combinations

from reviewsense.llm import contamination, mixing, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def soup(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(n))


def targets(sizes, most=3):
    """Sources' targets by resharing the excess until none is above its cap."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    out, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        share = {s: left * weight[s] / total for s in free}
        above = {s for s in free if share[s] > most * sizes[s] + 1e-9}
        if not above:
            return out | share
        for s in above:
            out[s] = most * sizes[s]
            left -= out[s]
        free -= above
    return out


def test_mix_reaches_targets(make_docs):
    rng = random.Random(1)
    rows = [(i, soup(rng, rng.randint(0, 40)), "en", rng.choice(["a", "b", "é", "Z", None, "big", "big", "big"])) for i in range(600)]
    rows += [(1000, None, "en", "none"), (1001, "\t one two  three\n", "en", "a"), (1002, "x " * 900, "en", "b")]
    got = {r["doc_id"]: r for r in mixing.words_taken(make_docs(rows)).collect()}
    assert len(got) == len(rows)
    sizes, largest = {}, {}
    for i, text, _, source in rows:
        n = len(WORD.findall(text or ""))
        assert got[i]["size"] == n
        sizes[source] = sizes.get(source, 0) + n
        largest[source] = max(largest.get(source, 0), n)
    want = targets(sizes)
    for source, size in sizes.items():
        own = [got[r[0]] for r in rows if r[3] == source]
        assert all(r["source_size"] == size and abs(r["target"] - want[source]) < 1e-6 * (1 + size) for r in own)
        assert abs(sum(r["taken"] for r in own) - want[source]) <= largest[source] / 2 + 1
        assert all(r["taken"] <= 3 * r["size"] for r in own)


def test_mixed_documents_repeat_whole_rows(spark, make_docs):
    rng = random.Random(2)
    docs = make_docs([(i, soup(rng, 20), "en", "ab"[i % 2]) for i in range(100)]).withColumnRenamed("lang", "size")
    taken = {r["doc_id"]: r["taken"] // r["size"] for r in mixing.words_taken(docs).collect()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    seen = [r["doc_id"] for r in mixed.collect()]
    assert {i: seen.count(i) for i in taken} == taken


def test_empty_tables(spark, make_docs):
    none = make_docs([])
    items = spark.createDataFrame([(1, "a b c d e f g h")], "item_id long, text string")
    assert mixing.words_taken(none).count() == 0
    assert mixing.mixed_documents(none).count() == 0
    assert quality.judged_documents(none).count() == 0
    assert contamination.overlaps(none, items).count() == 0
    assert contamination.overlaps(make_docs([(1, "a b c")]), items.limit(0)).count() == 0


def counts(text):
    w = WORD.findall(text or "")
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    often = {x for x in windows if windows.count(x) > 1}
    covered = {i + k for i, x in enumerate(windows) if x in often for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (
        len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)), len(covered),
    )


def test_quality_counts(make_docs):
    rng = random.Random(3)
    rows = [(i, "\n".join(soup(rng, rng.randint(0, 9), "ab") for _ in range(rng.randint(1, 9)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n\n\x0b"), (103, "a|b#é ü <x>\na|b#é"), (104, "o " * 3000), (105, "a\n\ra\n\n"), (104, "o")]
    got = quality.judged_documents(make_docs(rows)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    )
    want = []
    for i, text in rows:
        c = counts(text)
        want.append((i, *c, c[0] < 50 or 100 * c[4] > 50 * c[0]))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_quality_verdict_follows_lost_lines(make_docs):
    rng = random.Random(4)
    prose = "\n".join(soup(rng, 12) + "." for _ in range(8))
    menu = "\n".join(" | ".join(soup(rng, 12).split()) for _ in range(12))
    got = {
        r["doc_id"]: r
        for r in quality.judged_documents(
            make_docs([(1, prose), (2, menu), (3, prose + "\nPlease read our privacy policy."), (4, prose + "\n" + menu)])
        ).collect()
    }
    assert [got[i]["kept"] for i in (1, 2, 3, 4)] == [True, False, True, False]
    assert got[1]["cleaned"] == got[3]["cleaned"] == prose


def test_overlaps_find_every_way_to_exchange_a_fifth(spark, make_docs):
    exchanged = {1: 0, 3: 0, 4: 0, 5: 1, 7: 1, 9: 1, 10: 2, 14: 2, 15: 3, 16: 3}
    rows, want = [], set()
    for n, k in exchanged.items():
        for gone in [*combinations(range(n), k), range(k + 1)]:
            if len(gone) == k:
                want.add((len(rows), n, n - k))
            rows.append((len(rows), " ".join("other" if i in gone else f"w{n}-{i}" for i in range(n))))
    items = spark.createDataFrame([(n, " ".join(f"w{n}-{i}" for i in range(n))) for n in exchanged], "item_id long, text string")
    assert {tuple(r) for r in contamination.overlaps(make_docs(rows), items).collect()} == want


def test_overlaps_tolerate_exchanged_words(spark, make_docs):
    rng = random.Random(5)
    items = [(i, soup(rng, rng.choice([5, 9, 20, 60]), "abcdefghijklmnop")) for i in range(30)]
    rows, want = [], set()
    for i in range(120):
        base = soup(rng, 80).split()
        item, text = rng.choice(items)
        w = text.split()
        if i % 3 == 0 and len(w) >= 7:
            for k in range(8, len(w), 11):  # one word in eleven is another
                w[k] = "other"
            base[40:40] = [x.upper() for x in w]
            want.add((i, item))
        rows.append((i, " ".join(base)))
    rows += [(500, None), (501, ""), (502, items[2][1] if len(items[2][1].split()) < 7 else "short")]
    if rows[-1][1] == items[2][1]:  # a short item, copied exactly
        want.add((502, 2))
    table = spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string")
    docs = make_docs(rows)
    got = {(r["doc_id"], r["item_id"]) for r in contamination.overlaps(docs, table).collect()}
    assert got == want
    clean = contamination.clean_documents(docs.withColumnRenamed("lang", "leaked_id"), table, least_words=1)
    assert {r["doc_id"] for r in clean.collect()} == {r[0] for r in rows} - {d for d, _ in want}


def test_good_lines_in_other_scripts(make_docs):
    rng = random.Random(6)
    hindi = "\n".join(soup(rng, 12, "कखगघचछजझटठ") + "।" for _ in range(12))
    arabic = "\n".join(soup(rng, 12, "ابتثجحخدذر") + "؟" for _ in range(12))
    unpunctuated = "\n".join(soup(rng, 12, "कखगघचछजझटठ") + "•" for _ in range(12))
    found = quality.judged_documents(make_docs([(1, hindi), (2, arabic), (3, unpunctuated)])).collect()
    assert {r["doc_id"]: r["kept"] for r in found} == {1: True, 2: True, 3: False}


def test_short_benchmark_items_do_not_condemn_documents(spark, make_docs):
    rng = random.Random(7)
    long = soup(rng, 20)
    items = spark.createDataFrame([(1, "Yes"), (2, long)], "item_id long, text string")
    docs = make_docs([(1, "yes it is a clean text"), (2, f"some words {long} and more"), (3, None)])
    assert {(r["doc_id"], r["item_id"]) for r in contamination.overlaps(docs, items).collect()} == {(1, 1), (2, 2)}
    assert {r["doc_id"] for r in contamination.clean_documents(docs, items).collect()} == {1, 3}
    assert {r["doc_id"] for r in contamination.clean_documents(docs, items, least_words=1).collect()} == {3}
