"""Preprocessing learned on training months only.

Every fitted statistic (caps, medians, vocabularies, means and deviations)
is a handful of numbers per column, learned with one aggregation over the
training rows and applied as plain column expressions to every split.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, Window, functions as F

from scorelake.operators.ranking import column_quantiles

UNKNOWN = "INCONNU"


def save_json(spark, obj, path: str) -> None:
    """Write a small JSON document as a one-line text dataset."""
    spark.createDataFrame([(json.dumps(obj, sort_keys=True),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(path)


def load_json(spark, path: str):
    return json.loads("".join(r[0] for r in spark.read.text(path).collect()))


def winsor_caps(df: DataFrame, cols: list[str], q: float = 0.99) -> dict:
    """Exact linearly interpolated upper caps per column."""
    return column_quantiles(df, cols, q)


def approx_winsor_caps(df: DataFrame, cols: list[str], q: float = 0.99, accuracy: int = 10_000) -> dict:
    """One-pass approximate caps: observed values with rank error at most
    n / accuracy (Greenwald-Khanna sketch)."""
    row = df.agg(*[F.percentile_approx(c, q, accuracy).alias(c) for c in cols]).collect()[0]
    return {c: row[c] for c in cols}


def medians(df: DataFrame, cols: list[str]) -> dict:
    """Exact medians (mean of the two middle values for an even count); 0
    for a column with no value."""
    return {c: 0.0 if m is None else m for c, m in column_quantiles(df, cols, 0.5).items()}


def category_levels(df: DataFrame, cols: list[str]) -> DataFrame:
    """Frequency-ordered vocabulary per column: (column_name, level,
    n_train, level_index); NULL or blank is the level 'INCONNU'."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(F.when(F.trim(F.col(c)) != "", F.trim(F.col(c))), F.lit(UNKNOWN)).alias("level"))
        for c in cols])))
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n_train"))
    w = Window.partitionBy("column_name").orderBy(F.col("n_train").desc(), F.col("level"))
    return counts.withColumn("level_index", (F.row_number().over(w) - 1).cast("int"))


def mean_std(df: DataFrame, cols: list[str]) -> dict:
    """Mean and population deviation per column (scale 1 when 0 or NULL)."""
    row = df.agg(*[x for c in cols for x in (F.avg(c).alias("m_" + c), F.stddev_pop(c).alias("s_" + c))]).collect()[0]
    out = {}
    for c in cols:
        s = row["s_" + c]
        out[c] = {"mean": row["m_" + c], "std": s, "scale": s if s else 1.0}
    return out


# --- the preprocessing chain as one pipeline --------------------------------
#
# What a stage learns becomes a ``SQLTransformer``, so a fitted chain consists of Spark's
# own stages: it can be saved, and any later session can load and apply it.

def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_columns(new: dict[str, str], instead_of: list[str] | None = None) -> SQLTransformer:
    """Compute columns by SQL expressions, ``instead_of`` some that are there."""
    gone = f" EXCEPT ({', '.join(map(_quoted, instead_of))})" if instead_of else ""
    return SQLTransformer(statement=f"SELECT *{gone}" + "".join(f", {sql} AS {_quoted(c)}" for c, sql in new.items()) + " FROM __THIS__")


def numbers(keys: list[str], numeric: list[str], categorical: list[str], zero_fill: list[str]) -> SQLTransformer:
    """Keys, categories, and all features as numbers, those of ``zero_fill`` without NULLs."""
    cast = {c: f"CAST({_quoted(c)} AS DOUBLE)" for c in numeric}
    columns = [*map(_quoted, keys + categorical),
               *[f"{f'COALESCE({x}, 0D)' if c in zero_fill else x} AS {_quoted(c)}" for c, x in cast.items()]]
    return SQLTransformer(statement=f"SELECT {', '.join(columns)} FROM __THIS__")


# Interactions: quotients, 0 where undefined, and what else they derive.
RATIOS = {"ratio_impaye_credit": ("total_nb_impaye", "nb_credits"), "ratio_sav_credit": ("nb_sav", "nb_credits"),
          "mt_moyen_par_credit": ("moy_mt_init_brut", "nb_credits"), "ratio_campagnes_contacts": ("nb_campagnes", "nb_contacts_total"),
          "intensite_sav": ("nb_sav", "anciennete_annees"), "ratio_echeances_rest": ("moy_nbr_ech_rest", "moy_duree_initiale"),
          "ratio_solde_impaye": ("total_solde_impaye", "moy_mt_init_brut")}
AT_LEAST = {"flag_client_risque": ("score_risque", 1), "flag_multi_credits": ("nb_credits", 4)}
ENGAGEMENT = ("flag_sav_actif", "nb_campagnes", "nb_demandes")


def interactions() -> SQLTransformer:
    """Seven quotients, two flags, and in how many of three ways a customer is engaged."""
    quotients = {c: f"COALESCE(BROUND(TRY_DIVIDE({a}, {b}), 4), 0D)" for c, (a, b) in RATIOS.items()}
    flags = {c: f"IF({of} >= {least}, 1D, 0D)" for c, (of, least) in AT_LEAST.items()}
    ways = " + ".join(f"IF({c} > 0, 1D, 0D)" for c in ENGAGEMENT)
    return sql_columns(quotients | flags | {"score_engagement": ways})


class UpperCaps(Estimator):
    """Learns each column's upper quantile and caps larger values to it; NULL stays."""

    def __init__(self, columns: list[str], share: float = 0.99):
        super().__init__()
        self.columns, self.share = columns, share

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        caps = {c: cap for c, cap in winsor_caps(dataset, self.columns, self.share).items() if cap is not None}
        return sql_columns({c: f"IF({_quoted(c)} > {cap!r}D, {cap!r}D, {_quoted(c)})" for c, cap in caps.items()}, list(caps))


class MedianFill(Estimator):
    """Learns medians and puts them in the place of NULL."""

    def __init__(self, columns: list[str]):
        super().__init__()
        self.columns = columns

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        found = medians(dataset, self.columns)
        return sql_columns({c: f"COALESCE({_quoted(c)}, {float(m)!r}D)" for c, m in found.items()}, list(found))


class Indicators(Estimator):
    """Learns the levels of text columns, NULL and blank being one, and gives each a 0/1
    column.  Levels not seen, and those beyond the ``most`` frequent ones of a column,
    share a column of their own.  ``left_out`` names indicators that no model may use."""

    def __init__(self, columns: list[str], left_out: tuple[str, ...] = (), most: int = 200):
        super().__init__()
        self.columns, self.left_out, self.most = columns, left_out, most

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        found = category_levels(dataset, self.columns).where(F.col("level_index") < self.most).orderBy("column_name", "level_index").collect()
        new = {}
        for c in self.columns:
            own = f"COALESCE(NULLIF(TRIM({_quoted(c)}), ''), {_literal(UNKNOWN)})"
            levels = [r["level"] for r in found if r["column_name"] == c]
            new |= {f"{c}={level}": f"IF({own} = {_literal(level)}, 1D, 0D)" for level in levels}
            new[f"{c}=<unseen>"] = f"IF({own} IN ({', '.join(map(_literal, levels))}), 0D, 1D)" if levels else "1D"
        return sql_columns({c: sql for c, sql in new.items() if c not in self.left_out}, self.columns)


class FeatureVector(Estimator):
    """Puts all columns but the keys into the vector ``features``."""

    def __init__(self, keys: list[str]):
        super().__init__()
        self.keys = keys

    def _fit(self, dataset: DataFrame) -> VectorAssembler:
        return VectorAssembler(inputCols=[c for c in dataset.columns if c not in self.keys], outputCol="features", handleInvalid="error")


def preprocessing(keys: list[str], numeric: list[str], categorical: list[str], zero_fill: list[str], capped: list[str],
                  median_fill: list[str], left_out: tuple[str, ...] = (), interact: bool = True) -> Pipeline:
    """The whole chain, to be fitted on training rows alone: zero fill, interactions, upper
    caps, medians, categories, and the vector that models read."""
    return Pipeline(stages=[numbers(keys, numeric, categorical, zero_fill), *[interactions()] * interact, UpperCaps(capped),
                            MedianFill(median_fill), *[Indicators(categorical, left_out)] * bool(categorical), FeatureVector(keys)])


def feature_names(prep: PipelineModel) -> list[str]:
    return prep.stages[-1].getInputCols()


def standardize_columns(df: DataFrame, stats: dict) -> DataFrame:
    """(x - mean) / scale with statistics from :func:`mean_std`; NULL stays
    NULL and a zero deviation divides by 1."""
    return df.select(*[((F.col(c) - F.lit(stats[c]["mean"])) / F.lit(stats[c]["scale"])).alias(c)
                       if c in stats else F.col(c) for c in df.columns])
