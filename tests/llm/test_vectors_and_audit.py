"""Whitening, exact search and the filter audit against plain numpy and Python, on small made-up rows."""

import random
import re
from itertools import permutations

import numpy as np
import pytest

from ordersight.llm import eigen, filter_audit, nearest, whitening

VECTORS = "vec_id long, embedding array<float>, label int"


def whole(vector):
    return np.floor(np.array(vector, dtype=np.float32).astype(float) * 256).astype(int)


def usable(rows):
    return [(i, whole(v)) for i, v, _ in rows if v and all(c is not None and np.isfinite(c) for c in v)]


def vectors(n, d, seed=0, scale=1.0):
    """Random vectors with repeated ones, and rows that take no part."""
    rng = np.random.default_rng(seed)
    data = rng.standard_normal((n, d)) * np.linspace(2, 0.2, d) * scale
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)]
    rows += [(n + i, rows[i % 7][1], 1) for i in range(20)]
    odd = [None, [], [None] * d, [float("nan")] * d, [float("inf")] + [0.0] * (d - 1)]
    return rows + [(2 * n + i, v, 2) for i, v in enumerate(odd)]


def test_eigenpairs_against_a_full_decomposition():
    rng = np.random.default_rng(1)
    for values in ([5, 4, 3, 2, 1, 0.5], [1] * 6, [3, 3, 3, 3, 3, 1], [9, 1, 0, 0, 0, 0], [1e6, 1, 1e-3, 0, 0, 0], list(range(40, 0, -1)), [2], [7, 6.999999999, 1, 1, 1, 1]):
        q, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
        a = q * values @ q.T
        a = (a + a.T) / 2
        found, directions = eigen.largest_eigenpairs(a, 4)
        want = [v for v in sorted(values, reverse=True)[:4] if v > 1e-12 * max(values)]
        assert np.allclose(found, want, rtol=1e-9, atol=1e-12 * max(values)), (values, found)
        assert np.allclose(directions.T @ directions, np.eye(len(want)), atol=1e-10)
        assert np.allclose(a @ directions, directions * found, atol=1e-11 * max(values))
        for x in (-1.0, 0.7, 2.5):
            assert eigen.count_positive(a - x * np.eye(len(a))) == (np.linalg.eigvalsh(a) > x).sum()
    assert eigen.count_positive(np.array([[0.0, 1], [1, 0]])) == 1
    assert eigen.largest_eigenpairs(np.zeros((3, 3)), 4)[1].shape == (3, 0)


def test_whitening_against_numpy(spark):
    rows = vectors(300, 8) + [(5000, [1.0, 2.0], 0)]
    good = [(i, x) for i, x in usable(rows) if len(x) == 8]
    distinct = np.unique([x for _, x in good], axis=0)
    n, mean = len(distinct), distinct.mean(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS)).collect()
    assert len(got) == 4 * len(good)
    by_row = {(r.vec_id, r.component): r for r in got}
    signs = {}
    for i, x in good:
        deviation = sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, distinct.sum(axis=0)))
        for c in range(1, 5):
            r, want = by_row[i, c], (x - mean) @ directions[:, -c] / np.sqrt(values[-c])
            signs.setdefault(c, np.sign(want) * np.sign(r.whitened))
            assert r.whitened == pytest.approx(signs[c] * want, abs=1e-9) and (r.n, r.deviation) == (n, deviation)
            assert r.explained == pytest.approx(values[-c] / values.sum()) and r.identity_error < 1e-9


def test_whitening_of_few_and_flat_vectors(spark):
    frame = lambda rows: spark.createDataFrame(rows, VECTORS)
    assert whitening.whiten(frame([])).count() == 0
    assert whitening.whiten(frame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)])).count() == 0
    line = [(i, [float(i), 2.0 * i, 0.0], 0) for i in range(5)]
    got = whitening.whiten(frame(line)).collect()
    assert {r.component for r in got} == {1} and got[0].explained == pytest.approx(1)
    assert whitening.deviations(np.array([[1 << 40, 0], [0, 1]]), 1 << 20, np.array([0, 0])) == [None, 1 << 40]


@pytest.mark.parametrize("scale", [0.1, 30.0])
def test_nearest_against_all_pairs(spark, monkeypatch, scale):
    rows = vectors(400, 8, seed=3, scale=scale) + [(5000, [1.0, 2.0], 0), (5050, [1.0, 3.0], 0), (5100, [9.0], 0)]
    monkeypatch.setattr(nearest, "LANE_VECTORS", 100)
    monkeypatch.setattr(nearest, "BLOCK_BYTES", 256)
    good, want = usable(rows), []
    for q, x in good:
        if q % 50 == 0:
            scores = sorted((-int(x @ y), i) for i, y in good if i != q and len(y) == len(x))
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    df = spark.createDataFrame(rows, VECTORS)
    assert sorted(map(tuple, nearest.nearest_vectors(df, df.where("vec_id % 50 = 0")).collect())) == sorted(want)
    assert nearest.nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def test_cells_bound_every_component():
    x = np.array([[0, 127, -128], [128, 0, -1], [-129, 5, 5], [100_000, -7, 3], [-(1 << 40), 1, 0]])
    widths, cells = nearest.to_cells(x)
    low = widths[:, None] * cells.astype(np.int64)
    assert widths[0] == 1 and (low <= x).all() and (x < low + widths[:, None]).all()


def test_filter_audit_against_running_every_order(spark):
    rng = random.Random(4)
    # Made-up texts that fail the filters in many combinations.
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = []
    for _ in range(60):
        words = [word() for _ in range(rng.choice([20, 210]))]
        words = words if rng.random() < 0.6 else [rng.choice(words[:5]) for _ in words]
        text = " ".join(words)
        text = text.upper() if rng.random() < 0.4 else text
        texts.append(text + rng.choice(["", "", " #1"]))
    texts += [None, "", " \n", *texts[:15], texts[0]]
    docs = [(i * 3 % 97, t, rng.choice(["web", "", None, "books"])) for i, t in enumerate(texts)]
    labels = [(i, rng.choice([0, 1]), rng.choice([0, 1])) for i in range(0, 97, 2)]
    smallest = {}
    for i, t, _ in docs:
        smallest[t or ""] = min(i, smallest.get(t or "", i))

    def fails(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": smallest[text] < i}
        return {f for f, failed in tests.items() if failed}

    good, toxic = ({i for i, *label in labels if label[which] == 1} for which in (0, 1))
    want = {}
    for part in ("web", "", "books"):
        rows = [(i, fails(i, t or "")) for i, t, p in docs if (p or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                total[f] += len(gone)
                failing = [r for r in rows if f in r[1]]
                want[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(len(r[1]) == 1 for r in failing),
                    sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone),
                ]
        for (p, order, step), values in want.items():
            if p == part:
                values.append(total[order[step - 1]])
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    labelled = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(frame, labelled).collect()
    assert len(got) == len(want) == 1800
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == want
    assert filter_audit.audit_filters(frame.limit(0), labelled).count() == 0
