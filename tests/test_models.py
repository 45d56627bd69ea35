"""Held-out checks of the model path on the sf0.01 panel (small presets)."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from scorelake.ml import preprocess as P
from scorelake.ml import training as M


def small_matrix(spark):
    rows = [(str(k), "train" if k < 101 else "test", k % 2, float(k) if k % 10 else None, None if k % 4 == 0 else 2 * k,
             ["L'un", "b\\c", " b\\c ", "", None, "rare"][k % 6] if k != 7 else "once") for k in range(120)]
    return spark.createDataFrame(rows, "id string, split string, label int, a double, b int, c string")


def small_chain(**over):
    return P.preprocessing(["id", "split", "label"], ["a", "b"], ["c"], ["b"], ["a", "b"], ["a"], interact=False, **over)


def test_chain_by_hand(spark, tmp_path):
    data = M.prepare(small_matrix(spark), small_chain(left_out=("c=rare",)))
    train = [float(k) for k in range(101) if k % 10]
    cap, cap_b = np.quantile(train, 0.99), np.quantile([0.0 if k % 4 == 0 else 2.0 * k for k in range(101)], 0.99)
    assert data.features == ["b", "a", "c=INCONNU", "c=b\\c", "c=L'un", "c=once", "c=<unseen>"]
    rows = {int(r.id): r for r in data.df.collect()}
    assert rows[110].a == np.median(np.minimum(train, cap))
    assert rows[119].a == pytest.approx(cap) and rows[119].b == pytest.approx(cap_b) and rows[4].b == 0
    assert rows[6].features.toArray()[2:].tolist() == [0, 0, 1, 0, 0]
    assert rows[3].features.toArray()[2:].tolist() == [1, 0, 0, 0, 0]
    data.prep.save(str(tmp_path / "chain"))
    again = PipelineModel.load(str(tmp_path / "chain")).transform(small_matrix(spark))
    assert sorted(map(str, again.collect())) == sorted(map(str, data.df.collect()))


def test_interactions_by_hand(spark):
    names = sorted({c for pair in P.RATIOS.values() for c in pair} | {"score_risque", "flag_sav_actif", "nb_demandes"})
    values = {"total_nb_impaye": 3, "nb_credits": 4, "nb_sav": 1, "moy_mt_init_brut": 800, "nb_campagnes": 0, "nb_contacts_total": 0,
              "anciennete_annees": None, "moy_nbr_ech_rest": 5, "moy_duree_initiale": 48, "total_solde_impaye": 10,
              "score_risque": 2, "flag_sav_actif": 1, "nb_demandes": 6}
    row = spark.createDataFrame([tuple(None if values[c] is None else float(values[c]) for c in names)],
                                ", ".join(f"{c} double" for c in names))
    got = P.interactions().transform(row).first().asDict()
    assert {c: got[c] for c in got if c not in names} == {
        "ratio_impaye_credit": 0.75, "ratio_sav_credit": 0.25, "mt_moyen_par_credit": 200.0, "ratio_campagnes_contacts": 0.0,
        "intensite_sav": 0.0, "ratio_echeances_rest": 0.1042, "ratio_solde_impaye": 0.0125, "flag_client_risque": 1.0,
        "flag_multi_credits": 1.0, "score_engagement": 2.0}


def test_preprocessing_ignores_other_months(spark):
    matrix = small_matrix(spark)
    # Changing rows outside training must not change anything that is learnt.
    changed = matrix.withColumns({"a": F.when(F.col("split") == "test", 1e9).otherwise(F.col("a")),
                                  "c": F.when(F.col("split") == "test", "new").otherwise(F.col("c"))})
    learnt = [[s.getStatement() for s in M.prepare(m, small_chain()).prep.stages[:-1]] for m in (matrix, changed)]
    assert learnt[0] == learnt[1]


def brute_tree(x, g, h, depth, rows):
    """The best split by trying every value, then the same below."""
    if depth:
        score = lambda m: g[m].sum() ** 2 / (h[m].sum() + 1)
        tries = [(score(rows & (x[:, f] <= v)) + score(rows & (x[:, f] > v)) - score(rows), -f, -v)
                 for f in range(x.shape[1]) for v in np.unique(x[rows, f])[:-1]]
        if tries and max(tries)[0] > 1e-9:
            _, f, v = max(tries)
            below = x[:, -f] <= -v
            return brute_tree(x, g, h, depth - 1, rows & below) + brute_tree(x, g, h, depth - 1, rows & ~below)
    return np.where(rows, -g[rows].sum() / (h[rows].sum() + 1), 0)


def test_training_rows_are_shared_out():
    """Large training sets keep many cores busy; small ones stay together."""
    assert [M.training_partitions(n) for n in (0, 25_000, 730_000, 7_300_000, 200_000_000)] == [1, 1, 30, 96, 200]
