"""Histories, moves between months, drift, calibration and spans, on rows made here."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorelake.operators.calibration import calibrated
from scorelake.operators.drift import population_shift
from scorelake.operators.history import version_at
from scorelake.operators.relational import in_span_before
from scorelake.plans.monitoring import build_profile_history

DAY = dt.timedelta(days=1)


def history(spark, rows):
    names = "tiers_client string, periode_trt string, date_trt_extr string, id_tiers_siebel string, csp_mkt string, secteur_activite string"
    return build_profile_history(spark.createDataFrame(rows, names))


ROWS = [("7", "012025", "01JAN2025:02:00:00", "A", "x", None), ("7", " 022025", None, " A ", "x", " "),
        ("7", "042025", "01APR2025:02:00:00", "A", "x", None), ("7", "052025", "01MAY2025:02:00:00", "A", "y", None),
        ("7", "052025", "01APR2025:02:00:00", "A", "x", None), ("7", "062025", None, "B", None, None), ("7", "062025", None, "B", "b", "c"),
        ("7", "062025", None, "B", "b", None), ("8", "132025", None, "A", None, None), (None, "012025", None, "A", None, None),
        ("8", "122024", None, None, None, None)]


def test_profile_versions_by_hand(spark):
    got = {tuple(r) for r in history(spark, ROWS).collect()}
    day = lambda y, m: dt.date(y, m, 1)
    assert got == {("7", day(2025, 1), day(2025, 5), "A", "x", None, 3), ("7", day(2025, 5), day(2025, 6), "A", "y", None, 1),
                   ("7", day(2025, 6), None, "B", "b", "c", 1), ("8", day(2024, 12), None, None, None, None, 1)}
    assert {tuple(r) for r in history(spark, ROWS[::-1] + ROWS[:4]).collect()} == got


def test_later_month_changes_last_versions_alone(spark):
    before = {tuple(r) for r in history(spark, ROWS).filter("valid_to IS NOT NULL").collect()}
    after = history(spark, ROWS + [("7", "072025", None, "C", None, None), ("8", "072025", None, None, None, None)])
    assert before < {tuple(r) for r in after.collect()}
    assert {(r.tiers_client, r.csp_mkt) for r in version_at(after, F.lit("2025-03-15").cast("date")).collect()} == {("7", "x"), ("8", None)}


def test_spans_equal_all_pairs(spark):
    rng, start = np.random.default_rng(3), dt.datetime(1969, 11, 1)
    when = lambda: start + dt.timedelta(hours=int(rng.integers(0, 24 * 200)))
    rows = [(k, str(k % 3), when()) for k in range(60)] + [(99, "0", None), (98, None, start)]
    events = [(k, str(k % 4), when()) for k in range(200)] + [(900 + k, "1", rows[1][2] - d) for k, d in enumerate([0 * DAY, 30 * DAY, 30 * DAY + DAY / 24])]
    got = in_span_before(spark.createDataFrame(rows, "r int, k string, cut timestamp_ntz"),
                         spark.createDataFrame(events, "e int, k string, at timestamp_ntz"), "k", "cut", "at", 30)
    want = sorted((r, e) for r, a, cut in rows for e, b, at in events if cut and a == b and 0 * DAY < cut - at <= 30 * DAY)
    assert sorted((x.r, x.e) for x in got.collect()) == want
    assert (1, 901) in want and not {(1, 900), (1, 902)} & {*want}


def rising(points):
    """The mean at each score of the least-squares rising curve, by trying every stretch."""
    scores = sorted({s for s, _ in points})
    mean = lambda a, b: np.mean([y for s, y in points if a <= s <= b])
    return scores, [max(min(mean(a, b) for b in scores if b >= s) for a in scores if a <= s) for s in scores]


@pytest.mark.parametrize("seed", range(3))
def test_calibration_equals_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    points = [(float(rng.integers(1, 14)) / 20, int(rng.random() < 0.4)) for _ in range(60)]
    asked = [0.0, 0.01, 0.333, 0.5, 0.51, 0.64, 0.99]
    got = calibrated(spark.createDataFrame([(s,) for s in asked + [None]], "score double"), spark.createDataFrame(points, "score double, label int"))
    found = {r.score: r.probability for r in got.collect()}
    assert found.pop(None) is None
    assert [found[s] for s in asked] == pytest.approx(np.interp(asked, *rising(points)))
    assert np.mean([np.interp(s, *rising(points)) for s, _ in points]) == pytest.approx(np.mean([y for _, y in points]))


def test_calibration_without_known_rows(spark):
    none = spark.createDataFrame([], "score double, label int")
    assert [r.probability for r in calibrated(spark.createDataFrame([(0.5,)], "score double"), none).collect()] == [None]


def test_drift_by_hand(spark):
    rows = [("a", float(k), "x") for k in range(100)] + [("b", float(k), None) for k in range(50)] + [("b", None, "y")] * 50 + [("c", 1e9, "z")]
    table = spark.createDataFrame(rows, "g string, v double, c string")
    got = {r.feature: tuple(r)[1:] for r in population_shift(table, "g", "a", "b", ["v"], ["c"]).collect()}
    term = lambda t, s: (max(s, 1e-4) - max(t, 1e-4)) * math.log(max(s, 1e-4) / max(t, 1e-4))
    assert got["v"] == pytest.approx((0, 0.5, term(0, 0.5) + 5 * term(0.1, 0)))
    assert got["c"] == pytest.approx((0, 0.5, term(1, 0) + 2 * term(0, 0.5)))
    alone = {r.feature: tuple(r)[1:] for r in population_shift(table.filter("g = 'a'"), "g", "a", "b", ["v"], ["c"]).collect()}
    assert alone == {"v": (0, None, None), "c": (0, None, None)}
