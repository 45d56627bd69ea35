"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and returns documents again; the last
returns sequences.  ``run`` stores every stage's result and continues from there.

A document has a unique ``doc_id``; any other column may be NULL.  NULL and empty texts
have no language and go in the first stage, as everything does where no language is
labelled.  Further columns are kept whatever their names.  An empty table gives no
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from scorelake.llm.common import join_ids, read_table, stored
from scorelake.llm.decontaminate import find_leaks
from scorelake.llm.language import UNKNOWN, identify, learn_profiles
from scorelake.llm.near_duplicates import duplicate_groups
from scorelake.llm.packing import pack_documents
from scorelake.llm.secrets import corpus_secrets, mask_live

# A document less like its language than this is no text in any known language.
LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those unlike every labelled language."""
    # The verdict has columns of its own; documents may have some of the same names.
    own = {c: c if c == "text" else f"own {c}" for c in docs.columns}
    judged = identify(docs.withColumnsRenamed(own), learn_profiles(docs))
    kept = judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LANGUAGE_SCORE))
    return kept.select(*[F.col(now).alias(c) for c, now in own.items()])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates: four fifths of their
    five-word shingles in common."""
    groups = duplicate_groups(docs.select(F.col("doc_id").alias("id"), "text"))
    copies = stored(groups.where("not kept").select(F.col("id").alias("doc_id")), "copies")
    return join_ids(docs, copies, "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return join_ids(docs, stored(leaks, "leaks"), "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace live secrets in the text; all documents stay."""
    masked = mask_live(docs, corpus_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack_documents(docs.select(F.col("doc_id").alias("id"), "text")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
