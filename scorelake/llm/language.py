"""Language identification by rank-order profiles.

A profile lists the most frequent character n-grams of a language in order.  A
document's own list is compared with each profile by how far its n-grams are out
of place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from scorelake.llm.common import bound_batches, read_table

UNKNOWN = "und"
PROFILE = 400
CHUNK_CHARS = 1 << 18
# Counts of so many texts are held before they are added up.
MERGED_TEXTS = 200


def _letters() -> np.ndarray:
    """One bit per code point: is it a letter?"""
    return np.packbits([chr(k).isalpha() for k in range(0x110000)])


def text_grams(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters, lower-cased and packed into 63
    bits, and their counts.  Anything but a letter is a gap (0); n-grams of two and
    three may touch one.  Long texts are counted in pieces, with a gap between."""
    parts = []
    for at in range(0, len(text), CHUNK_CHARS):
        codes = np.frombuffer(f" {text[at:at + CHUNK_CHARS].lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(letters[codes], codes, 0).astype(np.uint64)
        two = (codes[:-1] << np.uint64(21)) | codes[1:]
        three = (codes[:-2] << np.uint64(42)) | two[1:]
        parts.append(np.unique(np.concatenate([codes[codes > 0], two[two > 0], three[codes[1:-1] > 0]]),
                               return_counts=True))
    return parts[0] if len(parts) == 1 else merged(parts)


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of several lists of n-grams."""
    grams, where = np.unique(np.concatenate([np.empty(0, np.uint64), *(g for g, _ in parts)]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([np.empty(0), *(n for _, n in parts)]), len(grams)).astype(np.int64)


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> DataFrame:
    """(lang, gram, place) of the ``size`` most frequent n-grams per language, from
    all documents (text, lang) with a language; ties go to the smaller n-gram."""
    packed = _letters()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = np.unpackbits(packed).astype(bool)
        for batch in batches:
            by_lang: dict[str, list] = {}
            for name, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                found = by_lang.setdefault(name, [])
                found.append(text_grams(text.as_py(), letters))
                if len(found) == MERGED_TEXTS:
                    found[:] = [merged(found)]
            for name, found in by_lang.items():
                grams, n = merged(found)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams)), pa.array(grams.view(np.int64)),
                                                  pa.array(n)], ["lang", "gram", "n"])

    counted = (bound_batches(docs).where("lang is not null and text is not null").select("lang", "text")
               .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counted.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < size).drop("n")


def identify(docs: DataFrame, profiles: DataFrame, size: int = PROFILE) -> DataFrame:
    """Documents with ``lang_pred`` and ``score`` added.

    A document's n-grams, most frequent first, are looked up in each profile; each
    costs the difference of the two places, or ``size`` if the profile lacks it.
    The smallest total wins, ties to the first name.  The score is one less the
    mean cost over ``size``.  NULL texts and texts without a letter are ``und``
    with score 0, as is everything when no profile was learnt.  ``profiles`` has
    ``size`` rows per language, so it goes to every task.
    """
    rows = profiles.collect()
    names = sorted({r["lang"] for r in rows})
    grams = np.unique(np.array([r["gram"] for r in rows], np.int64).view(np.uint64))
    places = np.full((len(grams) + 1, len(names)), -1, np.int32)  # the last row: in no profile
    for r in rows:
        places[np.searchsorted(grams, np.uint64(r["gram"])), names.index(r["lang"])] = r["place"]

    packed = _letters()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = np.unpackbits(packed).astype(bool)
        for batch in batches:
            said, scores = [], []
            for text in batch.column("text"):
                own, n = text_grams(text.as_py() or "", letters)
                if not len(own) or not names:
                    said.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                own = own[np.lexsort((own, -n))[:size]]
                at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
                there = places[np.where(grams[at] == own, at, len(grams))]
                cost = np.where(there < 0, size, np.abs(there - np.arange(len(own))[:, None])).mean(axis=0)
                said.append(names[int(cost.argmin())])
                scores.append(float(1 - cost.min() / size))
            kept = [batch.column(k) for k in range(batch.num_columns)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(said, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    taken = bound_batches(docs).drop("lang_pred", "score")
    return taken.mapInArrow(judge, taken.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)


def held_out(doc_id) -> F.Column:
    """One document in five, by its id, is kept from learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones outside the
    held-out fifth."""
    docs = read_table(spark, folder, "documents")
    profiles = learn_profiles(docs.where(~held_out("doc_id")))
    return identify(docs.select("doc_id", held_out("doc_id").alias("held_out"), "text"), profiles).drop("text")
