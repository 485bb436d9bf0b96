"""Vector codes, compared with plain rounds that measure every distance."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerline.llm.jobs import vector_codes
from ledgerline.llm.vector_codes import compress, root_down, root_up

SCHEMA = "vec_id bigint, label int, vector array<int>, code string"


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by measuring every part against every entry."""
    cut = vectors.reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        squares = ((cut[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        codes = squares.argmin(axis=2)
        if last:
            return codes, squares.min(axis=2).sum(axis=1), books
        for p in range(parts):
            for e in range(len(books[p])):
                own = cut[codes[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(axis=0) // len(own)


def result_of(codes):
    return {r.vec_id: (list(r.code), r.error, r.label) for r in codes.collect()}


@pytest.mark.parametrize("n, width, spread, entries", [(3000, 16, 900, 16), (400, 24, 3, 16), (5, 8, 50, 16), (600, 8, 200_000, 4)])
def test_codes_equal_plain_rounds(spark, n, width, spread, entries):
    rng = np.random.default_rng(n)
    centres = rng.integers(-spread, spread + 1, (20, width))
    vectors = centres[rng.integers(0, 20, n)] + rng.integers(-spread // 3, spread // 3 + 1, (n, width))
    rows = [(i, i % 3, v.tolist(), "x") for i, v in enumerate(vectors)]
    codes, books = compress(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5), 8, entries, 6)
    want, errors, want_books = plain_codes(vectors, 8, entries, 6)
    assert (books == want_books).all()
    assert result_of(codes) == {i: (want[i].tolist(), errors[i], i % 3) for i in range(n)}


def test_odd_vectors(spark):
    rows = [(1, None, [1, 2, 3], ""), (1, None, [1, 2, 3], ""), (None, 4, [5], ""), (3, 1, None, ""), (4, 1, [1, None], ""), (5, 1, [], "")]
    codes, books = compress(spark.createDataFrame(rows, SCHEMA), parts=2, entries=4, rounds=2)
    assert books.shape == (2, 4, 2)
    assert sorted((r.vec_id or 0, r.label or 0, r.error) for r in codes.collect()) == [(0, 4, 0), (1, 0, 0), (1, 0, 0), (5, 1, 0)]
    assert compress(spark.createDataFrame([], SCHEMA))[0].count() == 0
    with pytest.raises(ValueError, match="too large"):
        compress(spark.createDataFrame([(1, 1, [1 << 24], "")], SCHEMA))


def test_whole_roots():
    squares = np.array([0, 1, 2, 3, 4, (1 << 28) ** 2 - 1, (1 << 28) ** 2, (1 << 28) ** 2 + 1])
    assert root_down(squares).tolist() == [0, 1, 1, 1, 2, (1 << 28) - 1, 1 << 28, 1 << 28]
    assert root_up(squares).tolist() == [0, 1, 2, 2, 2, 1 << 28, 1 << 28, (1 << 28) + 1]


def test_job_codes_all_embeddings(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.2, (300, 64)).astype(np.float32)
    odd = [None, [float("nan")] * 64, [None] + [0.5] * 63]
    pq.write_table(pa.table({"vec_id": pa.array(range(303), pa.int64()), "embedding": pa.array([*map(list, vectors), *odd], pa.list_(pa.float32())),
                             "label": pa.array([i % 4 or None for i in range(303)], pa.int32())}), tmp_path / "embeddings.parquet")
    codes, errors, books = plain_codes(np.floor(vectors.astype(float) * 4096).astype(np.int64), 8, 16, 6)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    got = {r.vec_id: tuple(r)[1:] for r in vector_codes(spark, str(tmp_path)).collect()}
    assert got == {i: ("".join(f"{c:02x}" for c in codes[i]), errors[i], errors[i % 4::4].sum(), digest) for i in range(300)}
