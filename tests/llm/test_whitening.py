import math
import random
from collections import Counter

import numpy as np
import pytest

from telemflow.llm import whitening
from telemflow.llm.whitening import whiten


def plain_whitening(rows, length, components):
    """Covariance and projection of the whole table in numpy."""
    rows = [(i, v) for i, v in rows if v is not None and len(v) == length and all(c is not None and math.isfinite(c) for c in v)]
    grid = [(i, tuple(math.floor(64 * c) + 1_000_000 for c in v)) for i, v in rows]
    fit = np.array(sorted({x for _, x in grid}), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = ((fit * n - sums) / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    out = {}
    for i, x in grid:
        apart = np.array(x, dtype=object) * n - sums
        for k in range(min(components, length)):
            whitened = float((apart / n).astype(float) @ vectors[:, k] / math.sqrt(values[k]))
            out.setdefault((i, k + 1, n, int((apart * apart).sum())), []).append((whitened, values[k] / values.sum()))
    return out


@pytest.fixture(scope="module")
def rows():
    """Invented vectors with copies, repeated and missing ids, and entries that can't be used."""
    rng = random.Random(3)
    found = [(i, [rng.gauss(0.3 * k, 0.1 + 0.2 * k) for k in range(7)]) for i in range(300)]
    found += [(i + 1000, found[5][1]) for i in range(200)] + [(3, found[9][1]), (None, found[10][1])]
    bad = [None, [], [1.0] * 6, [1.0] * 6 + [None], [float("nan")] * 7, [float("inf")] * 7, [1e30] * 7]
    return found + [(5000 + i, v) for i, v in enumerate(bad)]


@pytest.mark.parametrize(("components", "entries", "blocks"), [(16, 1 << 17, 64), (3, 70, 2)])
def test_equals_numpy(spark, rows, monkeypatch, components, entries, blocks):
    monkeypatch.setattr(whitening, "BLOCK_ENTRIES", entries)
    monkeypatch.setattr(whitening, "BLOCKS_A_TASK", blocks)
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id bigint, embedding array<double>, x string, at int").repartition(3)
    found = whiten(table, components).collect()
    plain = plain_whitening(rows[:502], 7, components)
    assert Counter((r.vec_id, r.component, r.n, r.deviation) for r in found) == Counter({k: len(v) for k, v in plain.items()})
    signs = {}
    for r in found:
        whitened, explained = plain[r.vec_id, r.component, r.n, r.deviation][0]
        if abs(whitened) > 1e-6:
            signs.setdefault(r.component, set()).add(whitened * r.whitened > 0)
        assert abs(r.whitened) == pytest.approx(abs(whitened), abs=1e-8)
        assert r.explained == pytest.approx(explained, rel=1e-9)
        assert r.identity_error < 1e-9
    assert all(len(s) == 1 for s in signs.values())


def test_directions_without_variance_are_left_out(spark):
    table = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], "vec_id bigint, embedding array<float>")
    found = whiten(table).collect()
    assert {r.component for r in found} == {1}
    assert found[0].explained == pytest.approx(1)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_too_few_vectors(spark, vectors):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>")
    assert whiten(table).collect() == []
