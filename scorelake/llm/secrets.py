"""Find secrets in documents and tell live ones from copied examples.

A credential belongs to one owner; the key in a tutorial turns up everywhere.
So every candidate value is hashed and the hash counted over the whole corpus by
distinct repositories and owners.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorelake.llm.common import bound_batches, join_ids, read_table, stored

# A value with at least this many owners is a copied example.
EXAMPLE_OWNERS = 5
MASK = "[SECRET]"

# Kinds in the order that settles equal starts.
KINDS = ["assign", "access", "hex", "token"]
WORDS = ("passw", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9_/+=-]{20,}+")

SPAN = "struct<start:long,kind:int,end:long,value_start:long,hash:string>"


def looks_random(value: str) -> bool:
    """Letters and digits mixed as no word or path has them: 3.3 bits a character
    and a quarter of digits or more."""
    n = len(value)
    digits = sum(c.isdigit() for c in value)
    return n // 6 <= digits < n and -sum(k / n * math.log2(k / n) for k in Counter(value).values()) >= 3.3


def candidates(text: str) -> list[tuple[int, int, int, int, str]]:
    """(start, kind, end, start of the value, hash of the value) of all spans.

    ``assign``, ``access`` and ``hex`` follow fixed patterns; ``token`` adds long
    random-looking strings that none of them touches."""
    found = []
    low = text.lower()
    if any(word in low for word in WORDS):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    taken = sorted((s, e) for s, _, e, _ in found)
    at = reach = 0
    for m in TOKEN.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            reach, at = max(reach, taken[at][1]), at + 1
        if reach <= m.start() and looks_random(m[0]):
            found.append((m.start(), 3, m.end(), m.start()))
    return [(s, k, e, v, hashlib.sha256(text[v:e].encode("utf-8", "surrogatepass")).hexdigest())
            for s, k, e, v in sorted(found)]


def scan_secrets(docs: DataFrame, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Secrets of documents (id, text, owner, repository).

    Returns every document: (id, spans), the latter sorted structs (start, kind,
    end, value_start, live), offsets in code points, kind an index of ``KINDS``.
    ``live`` is false for values that ``example_owners`` or more owners share; a
    ``token`` is reported only while live.  NULL and empty texts have no spans; a
    NULL owner or repository counts as one.  Counts use all documents; they are
    combined before each shuffle, and a document's spans meet again by its id.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()),
                                   ("value_start", pa.int64()), ("hash", pa.string())]))
        names = ["start", "kind", "end", "value_start", "hash"]
        for batch in batches:
            spans = [[dict(zip(names, c)) for c in candidates(t.as_py() or "")] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("owner"), batch.column("repository"),
                                              pa.array(spans, kind)], ["id", "owner", "repository", "found"])

    found = stored(bound_batches(docs).select("id", "owner", "repository", "text").mapInArrow(
        scan, f"id long, owner string, repository string, found array<{SPAN}>"), "secrets")
    each = found.select("id", "owner", "repository", F.explode("found").alias("s")).select("id", "owner", "repository", "s.*")
    # A struct is never NULL, so that rows without a repository count as one of them.
    copied = (each.groupBy("hash", "owner").agg(F.count_distinct(F.struct("repository")).alias("repositories"))
              .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
              .where((F.col("owners") >= example_owners) | (F.col("repositories") >= 2 * example_owners))
              .select("hash", F.lit(False).alias("live")))
    # Only the few values that many share need to reach their spans.
    judged = (join_ids(each, stored(copied, "copied"), "hash", "left").withColumn("live", F.coalesce("live", F.lit(True)))
              .where(f"live or kind <> {KINDS.index('token')}")
              .groupBy("id").agg(F.sort_array(F.collect_list(
                  F.struct("start", "kind", "end", "value_start", "live"))).alias("spans")))
    none = F.array().cast("array<struct<start:long,kind:int,end:long,value_start:long,live:boolean>>")
    return found.select("id").join(judged, "id", "left").withColumn("spans", F.coalesce("spans", none))


def mask_live(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Documents (doc_id, text, ...) with the values of live secrets replaced by
    ``MASK``; copied examples stay.  ``found`` comes from ``scan_secrets``."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text, own):
            out, at = [], 0
            for a, b in sorted((s["value_start"], s["end"]) for s in own):
                if b > at:
                    out += [text[at:max(a, at)], MASK if a >= at else ""]
                    at = b
            return "".join([*out, text[at:]])
        return pd.Series([one(t, s) for t, s in zip(texts, spans)])

    live = stored(found.select(F.col("id").alias("doc_id"), F.filter("spans", lambda s: s["live"]).alias("_live"))
                  .where("size(_live) > 0"), "live")
    joined = join_ids(docs, live, "doc_id", "left")
    masked = joined.where("_live is not null").withColumn("text", mask("text", "_live"))
    return joined.where("_live is null").union(masked).select(docs.columns)


def _joined(spans: F.Column) -> F.Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def corpus_secrets(docs: DataFrame) -> DataFrame:
    """``scan_secrets`` over documents (doc_id, text, source).  The part of a source
    before a slash is its owner."""
    return scan_secrets(docs.select(F.col("doc_id").alias("id"), "text", F.col("source").alias("repository"),
                                    F.substring_index("source", "/", 1).alias("owner")))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those that follow the fixed
    patterns, all spans as text, and how many are live."""
    found = corpus_secrets(read_table(spark, folder, "documents"))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    fixed = F.filter("spans", lambda s: s["kind"] < KINDS.index("token"))
    return found.select(F.col("id").alias("doc_id"), count(0).alias("n_assign"), count(1).alias("n_access"),
                        count(2).alias("n_hex"), F.sha2(_joined(fixed), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
