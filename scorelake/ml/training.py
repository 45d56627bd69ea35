"""Model matrix, training, scoring and persistence on Spark MLlib.

Rows keep their keys through every step (scores are joined back by key,
never by position).  Preprocessing is fitted on the training months only;
the model sees one dense vector per row assembled by ``VectorAssembler``.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import random

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from scorelake import config as C
from scorelake.ml.preprocess import feature_names, load_json, save_json
from scorelake.operators.evaluation import roc_auc

KEYS = ["tiers_client", "periode_trt"]

# Boosting presets: rounds, depth, step, row fraction, feature fraction and
# the positive weight as a function of r = floor(negatives / positives).
PRESETS = {
    "v1": dict(rounds=200, depth=6, step=0.1, rows=1.0, cols=1.0, weight=lambda r: r),
    "v2": dict(rounds=300, depth=4, step=0.05, rows=0.8, cols=0.8, weight=lambda r: r),
    "v3": dict(rounds=500, depth=4, step=0.02, rows=0.7, cols=0.7, weight=lambda r: r),
    "final": dict(rounds=500, depth=4, step=0.02, rows=0.7, cols=0.7, weight=lambda r: r / 4),
}


def split_column() -> F.Column:
    p = F.col("periode_trt")
    return (F.when(p.isin(C.TRAIN_PERIODS), "train").when(p == C.VALIDATION_PERIOD, "validation")
            .when(p == C.TEST_PERIOD, "test").when(p == C.SCORE_PERIOD, "score"))


class ModelData:
    """Preprocessed, assembled rows of every split with keys and label."""

    def __init__(self, df: DataFrame, prep: PipelineModel, ratio: int):
        self.df = df
        self.prep = prep
        self.ratio = ratio

    @property
    def features(self) -> list[str]:
        return feature_names(self.prep)

    def split(self, name: str) -> DataFrame:
        return self.df.filter(F.col("split") == name)

    def train(self) -> DataFrame:
        """The labelled rows of the training months."""
        return self.split("train").filter(F.col("label").isNotNull())


def prepare(matrix: DataFrame, chain: Pipeline) -> ModelData:
    """Fit preprocessing on the labelled rows of the split "train" and apply it to all."""
    train = matrix.filter((F.col("split") == "train") & F.col("label").isNotNull())
    prep = chain.fit(train)
    c = train.agg(F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1")).collect()[0]
    ratio = int(c["n0"] // c["n1"]) if c["n1"] else 1
    return ModelData(prep.transform(matrix), prep, max(ratio, 1))


def training_partitions(n: int) -> int:
    """Partitions for ``n`` training rows: one per 25,000 rows, so that all cores share a
    fit.  Boosting runs several small jobs per tree level, so from 96 on partitions grow
    instead, up to a million rows."""
    return max(1, min(96, math.ceil(n / 25_000)), math.ceil(n / 1_000_000))


def training_rows(df: DataFrame) -> DataFrame:
    """Training rows laid out by a hash of their keys: sampling goes by position, so a
    fixed layout makes a fit repeatable however the rows arrive."""
    n = df.count()
    keys = [c for c in df.columns if c in KEYS] or df.columns
    return (df.repartition(training_partitions(n), *keys)
            .sortWithinPartitions(F.xxhash64(*keys), *keys))


def with_weight(df: DataFrame, positive_weight: float, negative_weight: float = 1.0) -> DataFrame:
    return df.withColumn("weight", F.when(F.col("label") == 1, F.lit(float(positive_weight)))
                         .otherwise(F.lit(float(negative_weight))))


def gbt(preset: str | dict, ratio: int, seed: int = 42, **over) -> tuple[GBTClassifier, float]:
    p = dict(PRESETS[preset]) if isinstance(preset, str) else dict(preset)
    p.update(over)
    est = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                        maxIter=int(p["rounds"]), maxDepth=int(p["depth"]), stepSize=float(p["step"]),
                        subsamplingRate=float(p["rows"]), featureSubsetStrategy=str(p["cols"]) if p["cols"] != 1.0 else "all",
                        seed=seed, maxBins=64, cacheNodeIds=False, checkpointInterval=50,
                        minInfoGain=float(p.get("min_gain", 0.0)),
                        minInstancesPerNode=int(p.get("min_rows", 1)))
    w = p["weight"](ratio) if callable(p["weight"]) else float(p["weight"])
    return est, float(w)


def fit_boosted(data: ModelData, preset: str | dict = "final", seed: int = 42, **over):
    """Fit weighted boosted trees on the training months."""
    est, w = gbt(preset, data.ratio, seed, **over)
    train = with_weight(training_rows(data.train()), w)
    return est.fit(train), w


def probability(model, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keys, label and the positive-class probability."""
    keep = keep or KEYS + ["label", "split"]
    out = model.transform(df)
    return out.select(*keep, vector_to_array("probability")[1].alias("probability"))


def auc_of(scored: DataFrame, score: str = "probability"):
    rows = roc_auc(scored.filter(F.col("label").isNotNull()), score, "label").collect()
    return rows[0]["auc"] if rows else None


def fit_logistic(data: ModelData, c: float = 0.1, max_iter: int = 1000):
    """L2 logistic regression on standardised features with balanced class
    weights; regParam = 1 / (C x total weight) matches an unscaled penalty
    of 1 / (2C) on the summed log-loss."""
    train = data.train()
    cnt = train.agg(F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1")).collect()[0]
    n0, n1 = cnt["n0"], cnt["n1"]
    n = n0 + n1
    w0, w1 = n / (2.0 * n0), n / (2.0 * max(n1, 1))
    train = with_weight(train, w1, w0)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=max_iter,
                            regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=True, tol=1e-8)
    return lr.fit(train)


def fit_forest(data: ModelData, trees: int = 100, depth: int = 10, seed: int = 42):
    """Random forest with balanced class weights."""
    train = training_rows(data.train())
    cnt = train.agg(F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1")).collect()[0]
    n0, n1 = cnt["n0"], cnt["n1"]
    n = n0 + n1
    train = with_weight(train, n / (2.0 * max(n1, 1)), n / (2.0 * n0))
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", numTrees=trees,
                                maxDepth=depth, seed=seed, maxBins=64)
    return rf.fit(train)


def save_model(spark, model, prep: PipelineModel, path: str, meta: dict | None = None) -> None:
    """Store preprocessing and model as one pipeline, with metadata."""
    stages = [*prep.stages, model]
    PipelineModel(stages=stages).write().overwrite().save(os.path.join(path, "model"))
    last = str(len(stages) - 1).zfill(len(str(len(stages))))
    save_json(spark, dict(meta or {}, stage=f"{last}_{model.uid}"), os.path.join(path, "meta"))


def load_model(spark, path: str) -> PipelineModel:
    """The stored pipeline: it turns raw rows of the model matrix into scores."""
    return PipelineModel.read().session(spark).load(os.path.join(path, "model"))


def model_stage_path(spark, path: str) -> str:
    """Folder of the stored tree model (node table and tree weights)."""
    return os.path.join(path, "model", "stages", load_json(spark, os.path.join(path, "meta"))["stage"])


def random_settings(trials: int, seed: int = 42) -> list[dict]:
    """Seeded random draws of boosted-tree settings."""
    rng = random.Random(seed)
    out = []
    for _ in range(trials):
        out.append(dict(rounds=rng.randint(200, 700), depth=rng.randint(3, 6),
                        step=round(math.exp(rng.uniform(math.log(0.005), math.log(0.05))), 5),
                        rows=round(rng.uniform(0.6, 1.0), 3), cols=round(rng.uniform(0.4, 1.0), 3),
                        min_gain=round(rng.choice([0.0, 0.0, 1e-4, 1e-3, 1e-2]), 5),
                        min_rows=rng.choice([1, 5, 10, 20, 50])))
    return out


def fingerprint(*parts) -> str:
    return hashlib.sha1(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()[:16]
