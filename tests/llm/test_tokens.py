"""Token ids, packing, token files and shards, compared with direct encoding."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm.packing import pack_documents, piece_lengths, write_buckets
from ledgerline.llm.pattern_packing import full_patterns, pack_by_patterns, plan_patterns
from ledgerline.llm.sharding import differencing, shard_by_bytes
from ledgerline.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files
from ledgerline.llm.tokens import as_ids, encoder

TEXTS = ["It's a  test", "\n\n x \n y", " lead", "trail ", "a\tb", "", None, "'ll\n'tis don't,  stop...", "é z",
         "plain words\nand lines 123 4x.", "nul\0 byte", "x", "word " * 5000 + "end", "日本語 text", "a  b"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected(tokenizer_file):
    whole = Tokenizer.from_file(tokenizer_file)
    return [whole.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.fixture
def docs(spark):
    rows = [(i * 3, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows[::-1], "doc_id bigint, text string, start string").repartition(3)


def test_word_cache_gives_the_ids_of_whole_texts(tokenizer_file, expected):
    for _ in range(2):
        assert [as_ids(b).tolist() for b in encoder(tokenizer_file).encode(TEXTS)] == expected


def test_pieces_are_powers_of_two_and_rebuild_documents(docs, tokenizer_file, expected, tmp_path):
    assert piece_lengths(2048 * 2 + 5, 2048) == [2048, 2048, 4, 1]
    rows = pack_documents(docs, tokenizer_file, limit=1024).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, ids in enumerate(expected):
        own = sorted((r for r in rows if r.doc_id == i * 3), key=lambda r: r.start)
        assert np.concatenate([as_ids(r.ids) for r in own]).tolist() == [*ids, 1]
        assert all(r.length & (r.length - 1) == 0 and r.length <= 1024 and r.offset == 0 for r in own)
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
    write_buckets(pack_documents(docs, tokenizer_file), f"{tmp_path}/buckets")
    assert "bucket=2048" in os.listdir(f"{tmp_path}/buckets")


def test_patterns_fill_sequences():
    lengths = np.array([1, 3, 4, 5, 9])
    found = {tuple(p) for p in full_patterns(lengths, 10).tolist()}
    assert found == {tuple(sorted((a, b, 10 - a - b))) for a in [0, *lengths] for b in lengths if 10 - a - b in lengths}


@pytest.mark.parametrize("counts, sequences", [
    ({}, 0), ({10: 3}, 3), ({6: 4, 4: 4}, 4), ({1: 1000}, 100), ({7: 2, 2: 2, 1: 2}, 2), ({3: 7, 4: 9}, 7)])
def test_plan_uses_up_the_histogram(counts, sequences):
    histogram = np.zeros(11, dtype=np.int64)
    for length, n in counts.items():
        histogram[length] = n
    plan, used = plan_patterns(histogram, 10), np.zeros(11, dtype=np.int64)
    for pattern, times in plan:
        assert 0 < sum(pattern) <= 10 and times > 0
        for length in pattern:
            used[length] += times
    assert (used == histogram).all() and sum(times for _, times in plan) == sequences


def test_pattern_packing_rebuilds_documents_in_full_sequences(spark, tokenizer_file, expected):
    texts = TEXTS + ["word " * n for n in range(1, 400)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, piece int").repartition(7)
    rows = pack_by_patterns(docs, tokenizer_file, limit=256).collect()
    documents, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r.piece):
        documents.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    total = 0
    for i, pieces in documents.items():
        ids = np.concatenate([as_ids(r.ids) for r in pieces]).tolist()
        total += len(ids)
        assert ids[-1] == 2 and (i >= len(expected) or ids[:-1] == expected[i]) and {r.doc_tokens for r in pieces} == {len(ids)}
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert all(r.length == 256 for r in pieces[1:])
    assert len(documents) == len(texts)
    for held in sequences.values():
        held.sort(key=lambda r: r.offset)
        ends = np.cumsum([0] + [r.length for r in held]).tolist()
        assert [r.offset for r in held] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) <= total / 256 * 1.02 + 1
    assert pack_by_patterns(docs.limit(0), tokenizer_file).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001).astype("<u4")
    packed = pack_ids(ids, bits)
    assert len(packed) == -(-1001 * bits // 8) and (unpack_ids(packed, 1001, bits) == ids).all()


def test_token_files_read_back_in_order(spark, docs, tokenizer_file, expected, tmp_path):
    write_token_files(docs, f"{tmp_path}/ids", tokenizer_file)
    rows = sorted(read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.doc_id)
    assert [as_ids(r.ids).tolist() for r in rows] == [[*ids, 0] for ids in expected]
    assert [r.start for r in rows] == np.cumsum([0] + [len(i) + 1 for i in expected])[:-1].tolist()
    write_token_files(docs.limit(0), f"{tmp_path}/none", tokenizer_file)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_differencing_is_tight_and_consistent():
    sizes = np.random.default_rng(1).integers(1, 10_000, 3000).tolist()
    totals, placed = differencing([[s] for s in sizes], 7)
    assert max(totals) - min(totals) <= 2
    assert totals == [sum(s for s, p in zip(sizes, placed) if p == [k]) for k in range(7)]
    assert differencing([], 2) == ([0, 0], [])


def test_shards_keep_equal_texts_together(spark):
    rng = np.random.default_rng(2)
    texts = ["é" * int(n) for n in rng.integers(1, 300, 500)] + [None, None, "", "x" * 700] + ["copy"] * 300
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    rows = shard_by_bytes(df, 4).collect()
    assert len(rows) == len(texts)
    shard_of, by_shard = {}, {}
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        assert shard_of.setdefault(text, r.shard) == r.shard
        by_shard.setdefault(r.shard, []).append(r)
    totals = [sum(r.size for r in own) for own in by_shard.values()]
    assert len(totals) == 4 and max(totals) - min(totals) < 600
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())
    assert shard_by_bytes(df.limit(0), 4).count() == 0
