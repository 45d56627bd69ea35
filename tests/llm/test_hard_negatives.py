"""Hard negatives against all pairs, on rows that the tests make."""

import math

import numpy as np
import pytest

from scorelake.llm import hard_negatives
from scorelake.llm.hard_negatives import mine_hard_negatives

COLUMNS = "id long, label int, vector array<double>"


def all_pairs(rows, anchors, most=5, lowest=80):
    rows = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v in rows
            if l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, label, own in rows:
        if anchor in anchors:
            scored = sorted((-sum(a * b for a, b in zip(own, v)), i, l) for i, l, v in rows if i != anchor)
            for p, positive, _ in [s for s in scored if s[2] == label][:most]:
                fit = [s for s in scored if s[2] != label and lowest * -p <= 100 * -s[0] <= 100 * -p][:most]
                out |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fit, 1)}
    return out


def mined(spark, rows, anchors):
    vectors = spark.createDataFrame(rows, COLUMNS)
    got = [tuple(r) for r in mine_hard_negatives(vectors, vectors.where(vectors.id.isin(anchors))).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.fixture(scope="module")
def rows():
    """Clusters, copies of one vector under many labels, and rows that take no part."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 24))
    made = [(centres[k % 12] + rng.normal(size=24) * (0.1 + k % 3)).tolist() for k in range(400)]
    rows = [(k, int(rng.integers(0, 4)), v) for k, v in enumerate(made)]
    rows += [(1000 + k, k % 3, made[0]) for k in range(60)]
    return rows + [(2000, None, made[1]), (2001, 1, None), (2002, 1, [None] + made[1][1:]), (2003, 1, [math.nan] + made[1][1:]),
                   (2004, 1, [math.inf] + made[1][1:]), (2005, 9, made[2]), (2006, 1, []), (2007, 2, made[3][:5])]


def test_equal_all_pairs(spark, rows):
    anchors = [*range(0, 400, 20), 1000, 1001, 2001, 2003, 2005, 2006, 2007]
    assert mined(spark, rows, anchors) == all_pairs(rows, anchors)


def test_small_blocks_give_the_same(spark, rows, monkeypatch):
    anchors = [0, 7, 40, 1000]
    monkeypatch.setattr(hard_negatives, "TOGETHER", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    try:
        assert mined(spark, rows, anchors) == all_pairs(rows, anchors)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_numbers_beyond_floating_point(spark):
    rng = np.random.default_rng(6)
    rows = [(k, k % 2, (rng.normal(size=4) * 2.0 ** 20 + 2.0 ** 20).tolist()) for k in range(40)]
    assert mined(spark, rows, [0, 1]) == all_pairs(rows, [0, 1])
    huge = [(k, k % 2, [1e30, float(k)]) for k in range(6)]
    assert {r[4:] for r in mined(spark, huge, [0])} == {(2 ** 63 - 1, 2 ** 63 - 1)}


def test_no_rows(spark):
    assert mined(spark, [], [0]) == set()
    assert mined(spark, [(0, 1, [1.0])], [0]) == set()


def test_index_leaves_dimensions_out(rows):
    """Every score above the threshold is found although dimensions are left out."""
    rng = np.random.default_rng(7)
    matrix = np.floor(rng.normal(size=(300, 40)) * np.linspace(90, 1, 40))
    anchors = matrix[:9]
    norms = hard_negatives._norms_from(anchors)
    least = np.full(9, 0.4 * norms[:, 0].max() ** 2)
    index = hard_negatives.Index(matrix, norms.max(axis=0), float(least.min()))
    assert index.held.max() < 40
    who, which, score = index.reaching(anchors, norms, least)
    scores = anchors @ matrix.T
    assert {*zip(who, which, score)} == {(a, r, scores[a, r]) for a, r in zip(*np.nonzero(scores >= least[:, None]))}
