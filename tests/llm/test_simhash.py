"""SimHash fingerprints and groups against a brute-force version."""

import random

import numpy as np
import xxhash

from reviewsense.llm import simhash
from reviewsense.llm.components import connected_components


def plain_fingerprint(text):
    w = (text or "").translate({c: c + 32 for c in range(65, 91)})
    w = [x for x in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in w).split(" ") if x]
    if not w:
        return 0
    h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups(nodes, linked):
    """The least node that each reaches."""
    root = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def test_documents_get_the_least_id_they_reach(make_docs):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdeÉü", k=5)) for _ in range(300)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE "), (4, " \t\n"), (5, "É é"), (6, "x " * 70000), (2, "one")]
    for i in range(10, 90):
        if i % 2 and i > 12:
            w = rng.choice(rows[8:])[1].split()
            w[rng.randrange(len(w))] = "changed"
        else:
            w = rng.choices(vocabulary, k=rng.choice([30, 300]))
        rows.append((i, " ".join(w)))
    got = sorted(map(tuple, simhash.near_duplicates(make_docs(rows)).collect()))
    fp = {i: plain_fingerprint(t) for i, t in rows}
    root = groups(sorted(fp), lambda a, b: (fp[a] ^ fp[b]).bit_count() <= 4)
    assert got == sorted((i, f"{fp[i]:016x}", root[i]) for i, _ in rows)
    assert len(set(root.values())) < len(root) - 10
    kept = simhash.one_of_each_group(make_docs(rows[:7] + rows[8:]).withColumnRenamed("lang", "repeat_id"))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))


def test_links_join_all_close_fingerprints(spark, monkeypatch):
    rng = random.Random(7)
    fps = {rng.getrandbits(64) for _ in range(60)}
    for x in list(fps):  # chains and clusters of flips
        for _ in range(6):
            x ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6)))
            fps.add(x)
    fps = sorted(fps)
    table = spark.createDataFrame([(int(np.uint64(x).view(np.int64)),) for x in fps], "fp long")
    links = simhash.fingerprint_links(table, len(fps))
    root = {r["node"] % 2**64: r["root"] % 2**64 for r in connected_components(links).collect()}
    want = groups(fps, lambda a, b: (a ^ b).bit_count() <= 4)
    same = lambda r: {frozenset(x for x in fps if r.get(x, x) == v) for v in {r.get(x, x) for x in fps}}
    assert same(root) == same(want)


def test_slices_give_the_same_links(monkeypatch):
    rng = random.Random(8)
    base = rng.getrandbits(64)
    fps = np.array(sorted({base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(200)}), dtype=np.uint64)
    whole = [x.tolist() for x in simhash.linked_in_block(fps, 3, 4, 2)]
    monkeypatch.setattr(simhash, "VALUES_AT_ONCE", 5000)
    assert [x.tolist() for x in simhash.linked_in_block(fps, 3, 4, 2)] == whole


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1100)]
    table = spark.createDataFrame([*chain, *star, (3, 3), (7, 1000)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(table).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(1000, 1100)}
    assert connected_components(table.limit(0)).count() == 0
