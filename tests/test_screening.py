import math
import random

from scorelake.functions.distributions import chi2_upper, normal_two_sided, student_two_sided
from scorelake.operators import screening as T
from scorelake.plans import screening
from scorelake.plans.inputs import Panel


def _long(spark, rows):
    return spark.createDataFrame(rows, "feature string, value double, label int")


def test_mann_whitney_matches_pair_counts(spark):
    rng = random.Random(11)
    rows = [("f", float(rng.choice([1, 2, 2, 3, 5, 8])), int(rng.random() < 0.3)) for _ in range(120)] + \
           [("f", None, 1), ("f", None, 0)]
    got = T.mann_whitney(_long(spark, rows)).collect()[0]
    x0 = [v for _, v, l in rows if l == 0 and v is not None]
    x1 = [v for _, v, l in rows if l == 1 and v is not None]
    u0 = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in x0 for b in x1)
    n0, n1 = len(x0), len(x1)
    n = n0 + n1
    counts = {}
    for v in x0 + x1:
        counts[v] = counts.get(v, 0) + 1
    ties = sum(t ** 3 - t for t in counts.values())
    sigma = math.sqrt(n0 * n1 / 12 * ((n + 1) - ties / (n * (n - 1))))
    z = (abs(u0 - n0 * n1 / 2) - 0.5) / sigma
    assert (got["n0"], got["n1"]) == (n0, n1)
    assert abs(got["u0"] - u0) < 1e-9 and abs(got["z"] - z) < 1e-9
    assert abs(got["p_value"] - min(1.0, normal_two_sided(max(z, 0.0)))) < 1e-12


def test_t_test_and_chi_square_by_hand(spark):
    rows = [("f", 1.0, 0), ("f", 2.0, 0), ("f", 3.0, 0), ("f", 5.0, 1), ("f", 7.0, 1)]
    r = T.t_test(_long(spark, rows)).collect()[0]
    sp2 = (2 * 1.0 + 1 * 2.0) / 3
    t = (2.0 - 6.0) / math.sqrt(sp2 * (1 / 3 + 1 / 2))
    assert abs(r["t"] - t) < 1e-12 and r["df"] == 3
    assert abs(r["p_value"] - student_two_sided(t, 3)) < 1e-12
    cat = spark.createDataFrame([("g", "a", 0)] * 30 + [("g", "a", 1)] * 10 + [("g", None, 0)] * 20 + [("g", None, 1)] * 20,
                                "feature string, value string, label int")
    c = T.chi_square(cat).collect()[0]
    # 2 x 2 table with Yates correction.
    obs = [[30, 10], [20, 20]]
    rt, ct, n = [40, 40], [50, 30], 80
    chi = sum((max(abs(obs[i][j] - rt[i] * ct[j] / n) - 0.5, 0)) ** 2 / (rt[i] * ct[j] / n)
              for i in range(2) for j in range(2))
    assert c["n_levels"] == 2 and c["df"] == 1 and abs(c["chi2"] - chi) < 1e-9
    assert abs(c["p_value"] - chi2_upper(chi, 1)) < 1e-12


def test_single_level_and_constant_features(spark):
    cat = spark.createDataFrame([("g", "a", 0), ("g", "a", 1)], "feature string, value string, label int")
    c = T.chi_square(cat).collect()[0]
    assert c["chi2"] is None and c["df"] == 0 and c["p_value"] is None
    const = _long(spark, [("f", 1.0, 0), ("f", 1.0, 1), ("f", None, 1)])
    pb = T.point_biserial(const, fill="median").collect()[0]
    assert pb["r"] is None and pb["fill_value"] == 1.0


def test_candidates_cover_every_measure(spark, data_dir):
    table, lineage = screening.build_candidates(Panel(spark, f"{data_dir}/sf0.001"))
    assert set(lineage) == set(table.columns) - {"tiers_client", "ever_label", "id_tiers_siebel"}
    count = {source: sum(s == source for s in lineage.values()) for source in set(lineage.values())}
    # Contracts: 39 measures, five modes, the number of rows and the largest amount.
    assert count == {"profile": 19, "contract": 46, "contact": 5, "service": 31, "complaint": 28, "inquiry": 22}
    rows = table.collect()
    assert len({r.tiers_client for r in rows}) == len(rows) > 0
    for name in ("ct_moy_mt_vr", "ct_marque_bien_principal", "sv_flag_canal_web", "rc_nb_agences", "di_date_premiere_demande"):
        assert any(r[name] is not None for r in rows), name
