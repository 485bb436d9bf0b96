"""Pack tokenised documents into training sequences without mixing documents.

Every document is cut into pieces whose lengths are powers of two: as many
pieces of ``limit`` tokens as fit, then one piece for each binary digit of the
rest. Each piece is a sequence of its own, so no sequence holds two documents,
and sequences of one length form a bucket that batches without any padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tokens import encoder

# Texts encoded at once; bounds the ids held by a worker.
TEXTS_AT_ONCE = 500
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"


def piece_lengths(n_tokens: int, limit: int) -> list[int]:
    """Powers of two, longest first, that add up to ``n_tokens``."""
    rest = n_tokens % limit
    return [limit] * (n_tokens // limit) + [
        1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def cut_documents(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int,
                  lengths_of: Callable[[int], list[int]]) -> Iterator[pa.RecordBatch]:
    """Encode batches of ``doc_id`` and ``text``, end each document with ``end_id``, and cut it.

    ``lengths_of`` gives the lengths of the pieces for a number of ids.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    encode = encoder(tokenizer_file).encode
    for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
        doc_ids, starts, lengths, pieces, totals = [], [], [], [], []
        for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
            ids += end
            start = 0
            for length in lengths_of(len(ids) // 4):
                doc_ids.append(doc_id)
                starts.append(start)
                lengths.append(length)
                pieces.append(ids[4 * start:4 * (start + length)])
                totals.append(len(ids) // 4)
                start += length
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
             pa.array(pieces, pa.binary()), pa.array(totals, pa.int64())],
            ["doc_id", "start", "length", "ids", "doc_tokens"])


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, limit: int = 2048) -> DataFrame:
    """One row per piece of every document of ``docs`` (``doc_id``, ``text``).

    ``start`` is the piece's place in its document, ``ids`` its ids as
    little-endian unsigned 32-bit integers, ``sequence_id`` and ``offset`` its
    sequence and place there. ``end_id`` ends every document, so a NULL or
    empty text gives one piece of one id. Repeated rows are packed each for
    itself. ``limit`` must be a power of two. No shuffle: a piece depends on
    its own document only.
    """
    if limit < 1 or limit & (limit - 1):
        raise ValueError("limit must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut_documents(batches, tokenizer_file, end_id, lambda n: piece_lengths(n, limit))

    pieces = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECES)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(),
                               "offset": F.lit(0).cast("bigint")})


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences with one folder per length, ready for batches of equal length."""
    sequences.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)
