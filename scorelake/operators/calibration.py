"""Scores as probabilities."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, functions as F


def calibrated(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``probability`` to rows with a ``score``.

    It comes from the rising curve that is nearest, by squares, to the labels of the
    ``known`` rows (score, label): linear between neighbouring known scores, level beyond
    the lowest and highest.  A higher score never gets a lower probability.  NULL for a
    NULL score, and everywhere if nothing is known.
    """
    # Equal scores act as one weighted point, so the fit grows with distinct scores alone.
    points = known.filter(F.col("score").isNotNull() & F.col("label").isNotNull()).groupBy("score").agg(
        F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    if points.isEmpty():
        return rows.withColumn("probability", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight", predictionCol="probability").fit(points)
    scored = model.transform(rows.withColumn("score", F.coalesce("score", F.lit(float("nan")))))
    known_score = ~F.isnan("score")
    return scored.withColumns({"probability": F.when(known_score, F.col("probability")), "score": F.when(known_score, F.col("score"))})
