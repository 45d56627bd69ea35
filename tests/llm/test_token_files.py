"""Token files: exact round trips, and ids equal to those of the tokenizers library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from scorelake.llm.token_files import BLOCK, TokenReader, TokenWriter, pack_block, read_token_files, unpack_block, write_token_files
from scorelake.llm.tokens import TextEncoder

TEXTS = [None, "", " ", "one two", "one two", "<|endoftext|> named in a text", "ünï cödé \U0001F600", "word " * 30_000,
         "a" + " " * 1_000_000 + "b", "\n" * 700_000, "x" * 200_000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoder_equals_the_library(library):
    encoder = TextEncoder()
    for text in TEXTS:
        assert encoder.encode(text, end=2).tolist() == library.encode(text or "", add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("ids", [
    [0], [2 ** 32 - 1], [5] * 100, [0, 2 ** 32 - 1], range(BLOCK), [3] * 4000 + [2 ** 31] * 96, [2 ** 32 - 1] * 50 + [0]])
def test_blocks_round_trip(ids):
    ids = np.array(ids, "<u4")
    assert unpack_block(pack_block(ids)).tolist() == ids.tolist()


def test_outliers_do_not_widen_a_block():
    ids = np.full(BLOCK, 7, "<u4")
    ids[::2] += 1
    small = len(pack_block(ids))
    ids[:40] = 2 ** 30
    assert len(pack_block(ids)) == small + 40 * 6


def test_any_range_of_a_file(tmp_path):
    rng = np.random.default_rng(2)
    docs = [rng.integers(0, 60_000, n).astype("<u4") for n in (1, 5000, 3, BLOCK, 20_000, 2)]
    writer = TokenWriter(f"{tmp_path}/made/here.tok")
    for k, ids in enumerate(docs):
        writer.add(k or None, ids)
    writer.close()
    reader, whole = TokenReader(f"{tmp_path}/made/here.tok"), np.concatenate(docs)
    for a, b in [(0, 0), (0, 1), (4095, 4097), (5000, 25_000), (0, len(whole))]:
        assert (reader.ids(a, b) == whole[a:b]).all()
    assert [name for part in reader.documents() for name, _, _ in part] == [None, 1, 2, 3, 4, 5]


def test_documents_come_back_in_order(spark, library):
    rows = [(k * 37 % 101, TEXTS[k % 8], -1) for k in range(101)] + [(None, "no id", 0), (50, "again", 0)]
    docs = spark.createDataFrame(rows, "id long, text string, n_ids int").repartition(4)
    files = write_token_files(docs, end=2, file_ids=20_000)
    assert files.count() > 3
    got = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.id for r in got] == [None] + sorted(r[0] for r in rows if r[0] is not None)
    at = 0
    for r in got:
        assert r.start == at and len(r.ids) == 4 * r.n_ids
        at += r.n_ids
    texts = sorted((str(i), library.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in rows)
    assert sorted((str(r.id), np.frombuffer(r.ids, "<u4").tolist()) for r in got) == texts


def test_no_documents(spark):
    none = spark.createDataFrame([], "id long, text string")
    assert read_token_files(write_token_files(none, end=2)).collect() == []
