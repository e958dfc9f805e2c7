"""Vector codes against plain Lloyd rounds that compare every entry."""

import hashlib
import math

import numpy as np
import pytest

from reviewsense.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def plain_report(rows, parts=16, entries=64, rounds=2):
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(np.float64) * 256).astype(np.int64).reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        apart = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        code, error = apart.argmin(axis=2), apart.min(axis=2).sum(axis=1)
        for p, e in np.ndindex(*books.shape[:2]) if step < rounds else ():
            if (code[:, p] == e).any():
                books[p, e] = x[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    labels = {}
    for r, e in zip(rows, error):
        labels[r[2]] = labels.get(r[2], 0) + int(e)
    return [(r[0], bytes(c.tolist()).hex(), int(e), labels[r[2]], digest) for r, c, e in zip(rows, code, error)]


@pytest.mark.parametrize("n", [9, 400])
def test_codes_equal_plain_rounds(spark, n):
    rng = np.random.default_rng(n)
    centres = rng.normal(size=(12, 32))
    # few different values, so that distances tie
    values = np.round(centres[rng.integers(12, size=n)] * 2 + rng.normal(size=(n, 32)) / 4) / 64
    rows = [(int(i), [float(v) for v in x], int(i) % 3 or None, "") for i, x in zip(rng.permutation(n), values)]
    rows += [(-1, None, 1, ""), (-2, [float("nan")] * 32, 1, ""), (-3, [None] * 32, 1, ""), (-4, [float("-inf")] * 32, 1, "")]
    got = vector_codes.code_report(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect())) == plain_report(rows)


def test_empty_and_uneven_vectors(spark):
    rows = [(1, [0.5] * 16, 1, ""), (2, [0.5] * 32, 1, "")]
    assert vector_codes.code_report(spark.createDataFrame(rows, SCHEMA).limit(0)).count() == 0
    with pytest.raises(Exception, match="one length"):
        vector_codes.code_report(spark.createDataFrame(rows, SCHEMA)).collect()
