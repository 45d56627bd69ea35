"""Evaluation of a score table: AUC, curves, threshold metrics.

All operators take a DataFrame with a score column and a 0/1 label column.
Curves and AUC first collapse rows to counts per distinct score, so ties
(and hot score values) cost one row, then use bucketed running sums instead
of a single-task global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from scorelake.operators.ranking import global_rank, prefix_sums


def _is_pos(label: str):
    return F.when(F.col(label) == 1, 1).otherwise(0).cast("long")


def _is_neg(label: str):
    return F.when(F.col(label) == 0, 1).otherwise(0).cast("long")


def score_counts(df: DataFrame, score: str, label: str, groups: list[str] | None = None) -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    groups = list(groups or [])
    return (df.filter(F.col(label).isin(0, 1) & F.col(score).isNotNull())
            .groupBy(*groups, score)
            .agg(F.sum(_is_pos(label)).alias("pos"), F.sum(_is_neg(label)).alias("neg")))


def roc_auc(df: DataFrame, score: str = "score", label: str = "label",
            groups: list[str] | None = None) -> DataFrame:
    """Exact area under the ROC curve per group, ties counting one half.

    AUC = sum over positives of (negatives scored lower + half the tied
    negatives) / (P N), the rank-sum (Mann-Whitney) form.  NULL without both
    classes.  Returns ``groups + [n_pos, n_neg, auc]``.
    """
    groups = list(groups or [])
    counts = score_counts(df, score, label, groups)
    cum = prefix_sums(counts, [F.col(score)], {"neg": F.col("neg")}, groups=groups)
    contrib = F.col("pos") * ((F.col("cum_neg") - F.col("neg")) + F.col("neg") * 0.5)
    agg = cum.groupBy(*groups).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                                   F.sum(contrib).alias("__u"))
    return agg.select(*groups, "n_pos", "n_neg",
                      F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                             F.col("__u") / (F.col("n_pos") * F.col("n_neg")).cast("double"))
                      .alias("auc"))


def auc_value(df: DataFrame, score: str = "score", label: str = "label"):
    """AUC of the whole DataFrame as a Python float (or None)."""
    row = roc_auc(df, score, label).collect()
    return row[0]["auc"] if row else None


def class_totals(df: DataFrame, label: str = "label") -> tuple[int, int]:
    """(positives, negatives) as Python ints: one small aggregate."""
    r = df.agg(F.sum(_is_pos(label)).alias("p"), F.sum(_is_neg(label)).alias("n")).collect()[0]
    return int(r["p"] or 0), int(r["n"] or 0)


def _descending_cum(df: DataFrame, score: str, label: str) -> DataFrame:
    counts = score_counts(df, score, label)
    return prefix_sums(counts, [-F.col(score)], {"pos": F.col("pos"), "neg": F.col("neg")})


def roc_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, counting score >= s as
    predicted positive; a rate is NULL when its class is empty."""
    p, n = class_totals(df, label)
    cum = _descending_cum(df, score, label)
    return cum.select(F.col(score).alias("threshold"),
                      (F.col("cum_neg") / F.lit(n)).alias("fpr") if n else F.lit(None).cast("double").alias("fpr"),
                      (F.col("cum_pos") / F.lit(p)).alias("tpr") if p else F.lit(None).cast("double").alias("tpr"))


def pr_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """(threshold, precision, recall) at every distinct score."""
    p, _ = class_totals(df, label)
    cum = _descending_cum(df, score, label)
    return cum.select(F.col(score).alias("threshold"),
                      (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
                      (F.col("cum_pos") / F.lit(p)).alias("recall") if p
                      else F.lit(None).cast("double").alias("recall"))


def running_totals(df: DataFrame, key: str = "tiers_client", score: str = "score",
                   label: str = "label") -> DataFrame:
    """Global rank by descending score (ties by key) with cumulative
    positives and scores."""
    return global_rank(df, [-F.col(score), F.col(key)],
                       {"positives": F.col(label).cast("long"), "score": F.col(score)})


def lift_curve(df: DataFrame, key: str = "tiers_client", score: str = "score",
               label: str = "label") -> DataFrame:
    """Share of positives captured over share of population at every rank."""
    p, neg = class_totals(df, label)
    n = p + neg
    ranked = running_totals(df, key, score, label)
    pct_pos = (F.col("cum_positives") / F.lit(p)) if p else F.lit(None).cast("double")
    pct_pop = F.col("rank_no") / F.lit(n) if n else F.lit(None).cast("double")
    return ranked.select(F.col("rank_no").cast("long"), F.col(key), pct_pop.alias("pct_population"),
                         pct_pos.alias("pct_positives"), (pct_pos / pct_pop).alias("lift"))


def gain_table(df: DataFrame, key: str = "tiers_client", score: str = "score",
               label: str = "label", points=range(10, 101, 10)) -> DataFrame:
    """Percentage of positives among the top floor(p n / 100) rows."""
    p, neg = class_totals(df, label)
    n = p + neg
    cuts = [(int(pt), (pt * n) // 100) for pt in points]
    spark = df.sparkSession
    cut_df = spark.createDataFrame(cuts, "pct_top int, n_top long")
    ranked = running_totals(df, key, score, label)
    at = ranked.filter(F.col("rank_no").isin([c for _, c in cuts if c > 0] or [-1])) \
        .select(F.col("rank_no").alias("n_top"), "cum_positives")
    # cut_df holds one row per cut point (ten rows).
    out = F.broadcast(cut_df).join(at, on="n_top", how="left")
    captured = F.coalesce(F.col("cum_positives"), F.lit(0))
    pct = F.round(100 * captured / F.lit(p), 2) if p else F.lit(None).cast("double")
    return out.select("pct_top", "n_top", pct.alias("pct_positives_captured"))


def _prf(tp, fp, fn):
    precision = F.when((tp + fp) > 0, tp / (tp + fp)).otherwise(0.0)
    recall = F.when((tp + fn) > 0, tp / (tp + fn)).otherwise(0.0)
    f1 = F.when((precision + recall) > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    return precision, recall, f1


def classification_metrics(df: DataFrame, score: str = "score", label: str = "label",
                           threshold: float = 0.5) -> DataFrame:
    """tp, fp, fn, precision, recall and F1 at score >= threshold (0 when a
    divisor is 0)."""
    pred = F.col(score) >= threshold
    agg = df.filter(F.col(label).isin(0, 1)).agg(
        F.count_if(pred & (F.col(label) == 1)).alias("tp"),
        F.count_if(pred & (F.col(label) == 0)).alias("fp"),
        F.count_if(~pred & (F.col(label) == 1)).alias("fn"))
    precision, recall, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return agg.select("tp", "fp", "fn", precision.alias("precision"), recall.alias("recall"),
                      f1.alias("f1"))


def confusion_matrix(df: DataFrame, score: str = "score", label: str = "label",
                     threshold: float = 0.5) -> DataFrame:
    """The four (label, predicted) counts, zero cells included."""
    pred = F.col(score) >= threshold
    lab = F.col(label)
    agg = df.filter(lab.isin(0, 1)).agg(
        F.count_if((lab == 0) & ~pred).alias("c00"), F.count_if((lab == 0) & pred).alias("c01"),
        F.count_if((lab == 1) & ~pred).alias("c10"), F.count_if((lab == 1) & pred).alias("c11"))
    cells = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("predicted"),
                               F.col(f"c{a}{b}").alias("n_rows")) for a in (0, 1) for b in (0, 1)])
    return agg.select(F.inline(cells))


def threshold_sweep(df: DataFrame, score: str = "score", label: str = "label",
                    thresholds=(0.10, 0.15, 0.20, 0.25, 0.30, 0.35, 0.40, 0.50)) -> DataFrame:
    """Precision, recall, F1 and list size at several thresholds, from
    counts per distinct score (small) crossed with the threshold list."""
    counts = score_counts(df, score, label)
    arr = F.array(*[F.lit(float(t)) for t in thresholds])
    x = counts.select("*", F.explode(arr).alias("threshold"))
    hit = F.col(score) >= F.col("threshold")
    agg = x.groupBy("threshold").agg(
        F.sum(F.when(hit, F.col("pos") + F.col("neg")).otherwise(0)).alias("n_targeted"),
        F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(hit, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~hit, F.col("pos")).otherwise(0)).alias("fn"))
    precision, recall, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    out = agg.select("threshold", F.col("n_targeted").cast("long"), precision.alias("precision"),
                     recall.alias("recall"), f1.alias("f1"))
    # Thresholds with no scored row still get a row.
    all_t = df.sparkSession.createDataFrame([(float(t),) for t in thresholds], "threshold double")
    return F.broadcast(all_t).join(out, on="threshold", how="left").select(
        "threshold", F.coalesce("n_targeted", F.lit(0)).cast("long").alias("n_targeted"),
        F.coalesce("precision", F.lit(0.0)).alias("precision"),
        F.coalesce("recall", F.lit(0.0)).alias("recall"), F.coalesce("f1", F.lit(0.0)).alias("f1"))


def overfit_verdict(gap):
    """'none' under 0.03, 'slight' under 0.05, else 'overfit'; NULL gap NULL."""
    return (F.when(gap.isNull(), F.lit(None).cast("string")).when(gap < 0.03, "none")
            .when(gap < 0.05, "slight").otherwise("overfit"))


def leaderboard_from_runs(runs: DataFrame, baseline: str) -> DataFrame:
    """Latest run per model from the run table: test AUC, recall, gap, the
    AUC gain over ``baseline`` and a rank by test AUC."""
    from scorelake.operators.relational import latest_per_key
    latest = latest_per_key(runs, ["model_name"], [("logged_at", True, True), ("run_id", False, True)])
    base_rows = latest.filter(F.col("model_name") == baseline).select("test_auc").collect()
    base = base_rows[0]["test_auc"] if base_rows else None
    from pyspark.sql import Window
    # One row per model name.
    w = Window.orderBy(F.col("test_auc").desc_nulls_last(), F.col("model_name"))
    return latest.select("model_name", "test_auc", "recall", "gap",
                         (F.col("test_auc") - F.lit(base).cast("double")).alias("gain"),
                         F.row_number().over(w).alias("rank_no"))
