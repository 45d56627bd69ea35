"""Evaluation, scoring and targeting jobs on the panel.

These jobs report on a score table.  When no trained model is involved they
use a transparent stand-in score, k / (k + 1) with k the number of marketing
contacts a customer received before the row's cutoff, so every figure can be
checked by hand; a model's probabilities plug into the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from scorelake import config as C
from scorelake.operators import evaluation as E
from scorelake.operators import targeting as T
from scorelake.operators.calibration import calibrated
from scorelake.operators.contacts import contacts_before_cutoff
from scorelake.operators.ranking import quantile_values
from scorelake.plans.inputs import Panel
from scorelake.sources.writers import csv_write
from scorelake.session import folder_path


def _ratio_score(n):
    return F.round(n / (n + F.lit(1)), 4)


def contact_scores(p: Panel) -> DataFrame:
    """Spine rows with the stand-in contact score."""
    sp = p.spine()
    k = contacts_before_cutoff(sp, p.contacts())
    return (sp.join(k, ["tiers_client", "periode_trt"], "left")
            .withColumn("score", _ratio_score(F.col("n_contacts").cast("double"))))


def contract_counts(p: Panel) -> DataFrame:
    """Contract rows per (customer, trimmed period) of the raw table."""
    raw = p.raw("credit_contracts")
    return (raw.filter(F.col("tiers_client").isNotNull())
            .groupBy("tiers_client", F.trim("periode_trt").alias("periode_trt"))
            .agg(F.count(F.lit(1)).alias("n_contract_rows")))


def _scored_month(spark, root) -> DataFrame:
    s = contact_scores(Panel(spark, root))
    return s.filter(F.col("periode_trt") == C.SCORE_PERIOD)


def _test_month(spark, root, period=C.TEST_PERIOD) -> DataFrame:
    s = contact_scores(Panel(spark, root))
    return s.filter((F.col("periode_trt") == period) & F.col("label").isNotNull())


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC of the stand-in score per labelled period."""
    s = contact_scores(Panel(spark, root)).filter(
        F.col("periode_trt").isin(C.LABELLED_PERIODS) & F.col("label").isNotNull())
    return E.roc_auc(s, "score", "label", groups=["periode_trt"]).select(
        "periode_trt", F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), "auc")


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 at 0.5 on the test month."""
    return E.classification_metrics(_test_month(spark, root), threshold=0.5)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The four outcome counts at 0.5 on the test month."""
    return E.confusion_matrix(_test_month(spark, root), threshold=0.5)


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points at every distinct test-month score."""
    return E.roc_curve(_test_month(spark, root))


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall points at every distinct test-month score."""
    return E.pr_curve(_test_month(spark, root))


def lift_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative lift at every rank of the test month."""
    return E.lift_curve(_test_month(spark, root))


def gain_table(spark: SparkSession, root: str) -> DataFrame:
    """Positives captured in the top 10%..100% of the test month."""
    return E.gain_table(_test_month(spark, root))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Metrics at thresholds 0.10..0.40 by 0.05 and 0.50."""
    return E.threshold_sweep(_test_month(spark, root))


def running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Global rank with cumulative positives and scores on the test month."""
    r = E.running_totals(_test_month(spark, root))
    return r.select("tiers_client", "score", "label", F.col("rank_no").cast("long"),
                    F.col("cum_positives").cast("long"), "cum_score")


def overfit_check(spark: SparkSession, root: str) -> DataFrame:
    """Training-months AUC minus test-month AUC, with a verdict."""
    s = contact_scores(Panel(spark, root)).filter(F.col("label").isNotNull())
    s = s.withColumn("split", F.when(F.col("periode_trt").isin(C.TRAIN_PERIODS), "train")
                     .when(F.col("periode_trt") == C.TEST_PERIOD, "test")).filter(F.col("split").isNotNull())
    a = E.roc_auc(s, groups=["split"])
    wide = a.groupBy().pivot("split", ["train", "test"]).agg(F.first("auc"))
    gap = F.col("train") - F.col("test")
    return wide.select(F.col("train").alias("train_auc"), F.col("test").alias("test_auc"),
                       gap.alias("gap"), E.overfit_verdict(gap).alias("verdict"))


def _model_scores(p: Panel) -> DataFrame:
    s = contact_scores(p).join(contract_counts(p), ["tiers_client", "periode_trt"], "left")
    b = _ratio_score(F.coalesce("n_contract_rows", F.lit(0)).cast("double"))
    return s.select("tiers_client", "periode_trt", "label", F.col("score").alias("contacts"),
                    b.alias("contracts"))


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in models compared by test AUC, recall and gap, with the gain
    over the contact-score baseline."""
    s = _model_scores(Panel(spark, root)).filter(F.col("label").isNotNull())
    s = s.withColumn("blend", F.round((F.col("contacts") + F.col("contracts")) / 2, 4))
    s = s.withColumn("split", F.when(F.col("periode_trt").isin(C.TRAIN_PERIODS), "train")
                     .when(F.col("periode_trt") == C.TEST_PERIOD, "test")).filter(F.col("split").isNotNull())
    long = s.select("split", "label", F.explode(F.array(*[
        F.struct(F.lit(m).alias("model_name"), F.col(m).alias("score"))
        for m in ["contacts", "contracts", "blend"]])).alias("m")).select(
        "split", "label", "m.model_name", "m.score")
    auc = E.roc_auc(long, groups=["model_name", "split"])
    wide = auc.groupBy("model_name").pivot("split", ["train", "test"]).agg(F.first("auc"))
    rec = (long.filter(F.col("split") == "test").groupBy("model_name")
           .agg(F.count_if((F.col("label") == 1) & (F.col("score") >= 0.5)).alias("tp"),
                F.count_if(F.col("label") == 1).alias("p"))
           .select("model_name", F.when(F.col("p") > 0, F.col("tp") / F.col("p")).otherwise(0.0)
                   .alias("recall")))
    # The baseline's test AUC is one number; it is read once and used as a literal.
    base_rows = wide.filter(F.col("model_name") == "contacts").select("test").collect()
    base = base_rows[0]["test"] if base_rows else None
    out = wide.join(rec, "model_name", "left")
    # Three rows: a global window over them is trivially small.
    w = Window.orderBy(F.col("test").desc_nulls_last(), F.col("model_name"))
    return out.select("model_name", F.col("test").alias("test_auc"), "recall",
                      (F.col("train") - F.col("test")).alias("gap"),
                      (F.col("test") - F.lit(base).cast("double")).alias("gain"),
                      F.row_number().over(w).alias("rank_no"))


def blend_scores(spark: SparkSession, root: str) -> DataFrame:
    """AUC of w a + (1 - w) b on the validation month for w = 0.3..0.8; the
    smallest weight reaching the best AUC is marked."""
    s = _model_scores(Panel(spark, root)).filter(
        (F.col("periode_trt") == C.VALIDATION_PERIOD) & F.col("label").isNotNull())
    weights = [round(0.3 + 0.1 * i, 1) for i in range(6)]
    long = s.select("label", F.explode(F.array(*[F.lit(w) for w in weights])).alias("w"),
                    "contacts", "contracts").select(
        "w", "label", (F.col("w") * F.col("contacts") + (1 - F.col("w")) * F.col("contracts")).alias("score"))
    auc = E.roc_auc(long, groups=["w"]).select("w", "auc")
    # Six rows, one per weight.
    w_all = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("w"))
    return auc.select("w", "auc", F.when(F.row_number().over(w_all) == 1, 1).otherwise(0).alias("is_best"))


def score_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Decile and target flag of every scored customer of the newest month."""
    s = _scored_month(spark, root)
    out = T.enrich_scores(s, threshold=0.5)
    return out.select("tiers_client", "score", "decile", F.col("target").cast("int"))


def approx_score_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Deciles from one-pass approximate edges (rank error <= n / 10,000)."""
    s = _scored_month(spark, root)
    return T.quantile_bins(s, "score", T.approx_decile_edges(s)).select("tiers_client", "score", "decile")


def scoring_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of the scoring month."""
    return T.scoring_kpis(_scored_month(spark, root), 0.5)


def decile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean / min / max score per decile of the newest month."""
    return T.decile_summary(T.quantile_bins(_scored_month(spark, root)))


def contact_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """Contact recommendation per scored customer from its decile."""
    d = T.quantile_bins(_scored_month(spark, root))
    return d.select("tiers_client", "decile", T.contact_recommendation("decile").alias("recommendation"))


def target_list_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Size, mean score and share of the contact list (0.5, deciles 9-10)."""
    return T.target_list_kpis(T.quantile_bins(_scored_month(spark, root)), 0.5, (9, 10))


def export_target_list(scored: DataFrame, path: str, threshold: float = 0.5, deciles=(9, 10)) -> None:
    """Write the ordered contact list as delimited text with a header."""
    lst = T.target_list(scored, threshold, deciles).select("tiers_client", "score", "decile")
    csv_write(lst, path, header=True)


def target_list_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the contact list of the newest month, best first, and read it
    back from the written files."""
    from scorelake.sources.readers import csv_read
    scored = T.quantile_bins(_scored_month(spark, root))
    path = folder_path(spark, root, "exports", "target_list")
    export_target_list(scored, path)
    back = csv_read(spark, path, "tiers_client string, score double, decile int")
    return back.orderBy(F.col("score").desc(), F.col("tiers_client").asc())


def _outcomes(p: Panel) -> DataFrame:
    return T.outcome_ids(p.raw("subscriber_outcomes"), C.OUTCOME_PERIOD)


def outcome_capture(spark: SparkSession, root: str) -> DataFrame:
    """Where next month's real subscribers fell among the deciles."""
    p = Panel(spark, root)
    d = T.quantile_bins(_scored_month(spark, root))
    d = d.join(_outcomes(p).withColumn("is_outcome", F.lit(1)), "tiers_client", "left")
    per = d.groupBy("decile").agg(F.count(F.lit(1)).alias("n_scored"),
                                  F.count("is_outcome").alias("n_found"))
    all_d = spark.range(1, 11).select(F.col("id").cast("int").alias("decile"))
    out = F.broadcast(all_d).join(per, "decile", "left").select(
        "decile", F.coalesce("n_scored", F.lit(0)).cast("long").alias("n_scored"),
        F.coalesce("n_found", F.lit(0)).cast("long").alias("n_found"))
    # Ten rows, one per decile.
    tot = F.sum("n_found").over(Window.partitionBy())
    return out.select("decile", "n_scored", "n_found",
                      F.when(tot > 0, F.round(100 * F.col("n_found") / tot, 2)).alias("pct_of_found"))


def score_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Found / missed real subscribers among the newest month's scores, their
    mean and median score, and the AUC of the score against them."""
    p = Panel(spark, root)
    s = _scored_month(spark, root)
    outc = _outcomes(p)
    marked = s.join(outc.withColumn("is_outcome", F.lit(1)), "tiers_client", "left") \
        .withColumn("is_outcome", F.coalesce("is_outcome", F.lit(0)))
    found = marked.filter(F.col("is_outcome") == 1)
    med = quantile_values(found, "score", [0.5])[0]
    auc_rows = E.roc_auc(marked, "score", "is_outcome").collect()
    auc = auc_rows[0]["auc"] if auc_rows else None
    n_outcomes = outc.count()
    stats = marked.agg(F.count(F.lit(1)).alias("n_scored"),
                       F.coalesce(F.sum("is_outcome"), F.lit(0)).cast("long").alias("found"),
                       F.avg(F.when(F.col("is_outcome") == 1, F.col("score"))).alias("mean_score_found"))
    return stats.select(
        "n_scored", F.lit(n_outcomes).cast("long").alias("n_outcomes"), "found",
        (F.lit(n_outcomes) - F.col("found")).cast("long").alias("not_found"),
        "mean_score_found", F.lit(med).cast("double").alias("median_score_found"),
        F.lit(auc).cast("double").alias("auc"))


def backtest_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of the newest month's scores against next month's subscribers,
    beside the test-month AUC."""
    p = Panel(spark, root)
    s = contact_scores(p)
    scored = s.filter(F.col("periode_trt") == C.SCORE_PERIOD).join(
        _outcomes(p).withColumn("pos", F.lit(1)), "tiers_client", "left") \
        .withColumn("pos", F.coalesce("pos", F.lit(0)))
    bt = E.roc_auc(scored, "score", "pos")
    test = E.roc_auc(s.filter((F.col("periode_trt") == C.TEST_PERIOD) & F.col("label").isNotNull()))
    rows = test.select("auc").collect()
    test_auc = rows[0]["auc"] if rows else None
    t = F.lit(test_auc).cast("double")
    return bt.select(F.col("auc").alias("backtest_auc"), t.alias("test_auc"),
                     (t - F.col("auc")).alias("gap"),
                     F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_positive_backtest"))


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Subscription probabilities of the month to score, learnt from the scores and labels
    of the validation month."""
    rows = contact_scores(Panel(spark, root))
    known = rows.filter((F.col("periode_trt") == C.VALIDATION_PERIOD) & F.col("label").isNotNull())
    scored = rows.filter(F.col("periode_trt") == C.SCORE_PERIOD).select("tiers_client", "score")
    return calibrated(scored, known.select("score", "label")).select("tiers_client", "score", "probability")
