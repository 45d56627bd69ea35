"""Find benchmark items in training documents.

The items form a BM25 index; every passage of every document is a query.  Block-max
WAND retrieves all items above a threshold without scoring the others, and the exact
overlap with an item's question and answer decides.  Short items are looked up whole.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorelake.llm.common import bound_batches, mix, read_table, text_runs, word_hashes

# Items are indexed in parts of so many words; passages are twice as long and start
# every PART words, so that some passage holds the whole of any part.
PART = 64
# Items of fewer words are looked up by their whole wording.
MIN_WORDS = 8
# Share of a part's highest possible BM25 score.
RETRIEVED = 0.5
NGRAM = 5
# Share of the n-grams of a question, and of its answer, that must be there: all of a half
# of up to so many words, and less the longer it is, down to half of them.
WHOLE_WORDS, HALF_WORDS = 8, 32
BLOCK = 32
# An index covers items of so many characters; more items make more indexes.
INDEX_CHARS = 20_000_000

# Words are lower-cased runs of letters, digits and marks.  In scripts written without
# spaces every character is a word.
BETWEEN = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])
UNSPACED = ("CJK", "IDEOGRAPHIC", "HIRAGANA", "KATAKANA", "HALFWIDTH KATAKANA", "BOPOMOFO", "YI ", "THAI", "LAO", "KHMER",
            "MYANMAR", "TIBETAN", "TAI ", "NEW TAI LUE", "BALINESE", "JAVANESE")
PLAIN, GAP, ALONE = 0, 1, 2


def _kind(char: str) -> int:
    if not char.isalnum() and unicodedata.category(char)[0] != "M":
        return GAP
    return ALONE if unicodedata.name(char, "").startswith(UNSPACED) else PLAIN


# By code point; the planes from 0x20000 on hold ideographs.
KINDS = np.full(0x110000, ALONE, np.uint8)
KINDS[:0x20000] = [_kind(chr(k)) for k in range(0x20000)]
KINDS[0x40000:] = GAP


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` of a run of lower-cased texts, in any script."""
    lead = np.flatnonzero(data >= 0xC0)
    if not len(lead):
        return word_hashes(data, offsets, BETWEEN)
    first = data[lead].astype(np.int32)
    size = 2 + (first >= 0xE0) + (first >= 0xF0)
    code = first & (0x7F >> size)
    for k in (1, 2, 3):
        more = size > k
        code[more] = code[more] << 6 | data[lead[more] + k] & 0x3F
    kind = KINDS[code]
    data = data.copy()
    for k in range(4):
        data[lead[(kind == GAP) & (size > k)] + k] = 32
    alone = kind == ALONE
    return word_hashes(data, offsets, BETWEEN, np.concatenate([lead[alone], (lead + size)[alone]]))


def _words(text: str) -> np.ndarray:
    runs = text_runs(pc.utf8_lower(pa.array([text])))
    return split_words(*next(runs)[1:])[0]


def _ngrams(words: np.ndarray, size: int) -> np.ndarray:
    joined = words
    for k in range(1, size):
        joined = mix(joined[:-1] * np.uint64(3) + words[k:])
    return joined


def question_and_answer(text: str) -> list[np.ndarray]:
    """The words of an item's question and of its answer, the last line or sentence; a
    single sentence is cut in half."""
    parts = re.match(r"(?s)(.*\S.*(?:\n|[.!?:]\s|[。！？：]))(\s*\S.*)$", text.strip())
    halves = [_words(half) for half in parts.groups()] if parts else []
    return halves if halves and all(map(len, halves)) else np.array_split(_words(text), 2)


def required(words: int) -> float:
    """The share of a half's n-grams that counts as its being there."""
    return 1 - 0.5 * min(1, max(0, words - WHOLE_WORDS) / (HALF_WORDS - WHOLE_WORDS))


class Index:
    """BM25 postings of item parts by pairs of adjacent words.

    Impacts are shares of the part's own highest score.  A term's postings are
    sorted by part, with the largest impact of each block of ``BLOCK`` postings.
    Items of fewer than ``MIN_WORDS`` words are kept apart, by their whole wording."""

    def __init__(self, items: list[tuple[int, str]], k1: float = 1.2, b: float = 0.75):
        # Item, number of words, and of either half: size of n-grams, these, share required.
        self.items: list[tuple[int, int, list[tuple[int, np.ndarray, float]]]] = []
        self.owner: list[int] = []
        parts: list[Counter] = []
        short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item, text in items:
            words = _words(text)
            if len(words) < MIN_WORDS:
                if len(words):
                    short[len(words)][int(_ngrams(words, len(words))[0])].append(item)
                continue
            halves = question_and_answer(text)
            sizes = [min(NGRAM, len(half)) for half in halves]
            self.items.append((item, len(words), [(size, np.unique(_ngrams(half, size)), required(len(half)))
                                                  for size, half in zip(sizes, halves)]))
            count = max(1, math.ceil(len(words) / PART))
            for part in np.array_split(words, count):
                if len(part) > 1:
                    parts.append(Counter(_ngrams(part, 2).tolist()))
                    self.owner.append(len(self.items) - 1)
        # For each number of words: the sorted wordings and the items of each.
        self.short = {size: (np.array(sorted(known), np.uint64), [known[w] for w in sorted(known)])
                      for size, known in short.items()}
        held = Counter(term for part in parts for term in part)
        mean = sum(map(len, parts)) / max(1, len(parts))
        postings = defaultdict(list)
        for k, part in enumerate(parts):
            scores = {t: math.log(1 + (len(parts) - held[t] + 0.5) / (held[t] + 0.5)) * n * (k1 + 1)
                      / (n + k1 * (1 - b + b * len(part) / mean)) for t, n in part.items()}
            whole = sum(scores.values())
            for t, score in scores.items():
                postings[t].append((k, score / whole))
        self.terms = np.array(sorted(postings), np.uint64)
        self.postings = [tuple(zip(*postings[t])) for t in self.terms.tolist()]
        self.tops = [[max(w[k:k + BLOCK]) for k in range(0, len(w), BLOCK)] for _, w in self.postings]
        self.most = np.array([*(max(t) for t in self.tops), 0.0])

    def search(self, terms: list[int], threshold: float) -> dict[int, float]:
        """All parts that score ``threshold`` or more for distinct ``terms``."""
        found: dict[int, float] = {}
        at = {t: 0 for t in terms}

        def forward(t: int, part: int) -> None:
            at[t] = bisect_left(self.postings[t][0], part, at[t])
            if at[t] == len(self.postings[t][0]):
                del at[t]

        while at:
            order = sorted(at, key=lambda t: self.postings[t][0][at[t]])
            reach, pivot = 0.0, None
            for k, t in enumerate(order):
                reach += self.most[t]
                if reach >= threshold:
                    pivot = self.postings[t][0][at[t]]
                    break
            if pivot is None:
                break
            while k + 1 < len(order) and self.postings[order[k + 1]][0][at[order[k + 1]]] == pivot:
                k += 1
            low = order[:k + 1]
            blocks = {t: bisect_left(self.postings[t][0], pivot, at[t]) // BLOCK for t in low}
            if sum(self.tops[t][j] for t, j in blocks.items() if j < len(self.tops[t])) < threshold:
                # No part up to the end of these blocks, or to the next term, can do.
                ends = [self.postings[t][0][min((j + 1) * BLOCK, len(self.postings[t][0])) - 1] + 1 for t, j in blocks.items()]
                ends += [self.postings[t][0][at[t]] for t in order[k + 1:k + 2]]
                for t in low:
                    forward(t, max(pivot + 1, min(ends)))
                continue
            for t in low:
                forward(t, pivot)
            score = sum(self.postings[t][1][at[t]] for t in low if t in at and self.postings[t][0][at[t]] == pivot)
            if score >= threshold:
                found[pivot] = score
            for t in low:
                if t in at:
                    forward(t, pivot + 1)
        return found

    def short_leaks(self, words: np.ndarray, first: np.ndarray):
        """(text, item) of the short items in a run of texts, given its words and each
        text's first."""
        for size, (known, items) in self.short.items():
            joined = _ngrams(words, size)
            if not len(joined):
                continue
            which = np.minimum(np.searchsorted(known, joined), len(known) - 1)
            at = np.flatnonzero(known[which] == joined)
            text = np.searchsorted(first, at, "right") - 1
            inside = at + size <= first[text + 1]
            for k, w in np.unique(np.stack([text[inside], which[at[inside]]], 1), axis=0).tolist():
                for item in items[w]:
                    yield k, item

    def leaks(self, words: np.ndarray, terms: np.ndarray, reach: np.ndarray):
        """(item, score, question overlap, answer overlap) of the items in a document:
        its words, its word pairs' terms (len(self.terms) if none) and their highest
        impacts."""
        found: dict[int, tuple[float, set[int]]] = {}
        total = np.concatenate([[0.0], np.cumsum(reach)])
        starts = np.arange(0, max(1, len(terms) - PART + 1), PART)
        for start in starts[total[np.minimum(starts + 2 * PART, len(terms))] - total[starts] >= RETRIEVED - 1e-6].tolist():
            here = np.unique(terms[start:start + 2 * PART])
            for part, score in self.search(here[here < len(self.terms)].tolist(), RETRIEVED).items():
                best, places = found.get(self.owner[part], (0.0, set()))
                found[self.owner[part]] = max(score, best), places | {start}
        for k, (score, places) in found.items():
            overlaps = [self.overlap(k, words, start) for start in places]
            if confirmed := [o for o in overlaps if o]:
                yield self.items[k][0], score, *max(confirmed)

    def overlap(self, k: int, words: np.ndarray, start: int) -> tuple[float, float] | None:
        """Shares of an item's question and answer that stand together near a retrieved
        passage, None if either has too little."""
        _, length, halves = self.items[k]
        passage = words[max(0, start - length):start + 2 * PART + length]
        size, question, _ = halves[0]
        asked = np.flatnonzero(np.isin(_ngrams(passage, size), question))
        if not len(asked):
            return None
        middle = int(np.median(asked))
        near = passage[max(0, middle - length):middle + length + NGRAM]
        shares = [float(np.isin(half, _ngrams(near, size)).mean()) for size, half, _ in halves]
        return tuple(shares) if all(share >= least for share, (*_, least) in zip(shares, halves)) else None


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items (item_id, text) found in documents (doc_id, text).

    Returns (doc_id, item_id, score, question_overlap, answer_overlap), a row per
    document and item.  An item's question and answer must stand together, the shorter
    they are the more completely; items of fewer than ``MIN_WORDS`` words match where all
    their words stand in order.  NULL texts and those without a word match nothing.  Repeated
    items are each reported.
    The items go to every task, in indexes of ``INDEX_CHARS`` characters that search
    the documents one after the other, however many items there are.
    """
    bound_batches(docs)
    known = benchmark.where("text is not null and item_id is not null")
    chars = known.agg(F.sum(F.length("text"))).first()[0] or 0
    count = math.ceil(chars / INDEX_CHARS)
    out = docs.sparkSession.createDataFrame([], LEAKS)
    for k in range(count):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).select("item_id", "text").collect()
        # Its plain arrays are sent, not the object: executors may lack this package.
        index = docs.sparkSession.sparkContext.broadcast(vars(Index([tuple(row) for row in rows])))
        out = out.union(docs.select("doc_id", "text").mapInArrow(_searcher(index), LEAKS))
    return out


LEAKS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _searcher(shared):
    def search(batches):
        index = Index.__new__(Index)
        vars(index).update(shared.value)
        for batch in batches:
            ids, rows = batch.column("doc_id").to_pylist(), []
            for at, data, offsets in text_runs(pc.utf8_lower(batch.column("text"))):
                words, first = split_words(data, offsets)
                rows += [(ids[at + k], item, 1.0, 1.0, 1.0) for k, item in index.short_leaks(words, first)]
                if len(words) < 2 or not len(index.terms):
                    continue
                pairs = _ngrams(words, 2)
                terms = np.minimum(np.searchsorted(index.terms, pairs), len(index.terms) - 1)
                terms[index.terms[terms] != pairs] = len(index.terms)
                reach = index.most[terms]
                total = np.concatenate([[0.0], np.cumsum(reach), [0.0]])
                total[-1] = total[-2]
                for k in np.flatnonzero(total[first[1:]] - total[first[:-1]] >= RETRIEVED - 1e-6).tolist():
                    lo, hi = int(first[k]), int(first[k + 1])
                    rows += [(ids[at + k], *leak) for leak in index.leaks(words[lo:hi], terms[lo:hi - 1], reach[lo:hi - 1])]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
    return search


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
