"""Token files: documents as fixed-width packed ids, in document order.

Each id takes the fewest bits that the vocabulary needs. Ids lie in blocks of
whole documents; a block names its documents and where each one ends, so a
reader unpacks a block with a few numpy calls and finds any document without
reading the others. Blocks are rows of a Parquet dataset: Spark commits the
files, on any storage, and a task that ran twice leaves no second copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tokens import as_ids, encoder

# A block is closed once it holds this many ids.
BLOCK_IDS = 65_536
TEXTS_AT_ONCE = 500
BLOCKS = ("part int, block int, first_id bigint, n_ids bigint, bits int, "
          "doc_ids array<bigint>, doc_ends array<bigint>, packed binary")
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, highest bit first."""
    digits = np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)
    return np.packbits(digits[:, 32 - bits:]).tobytes()


def unpack_ids(packed: bytes, n_ids: int, bits: int) -> np.ndarray:
    """The ``n_ids`` ids that ``pack_ids`` packed."""
    digits = np.zeros((n_ids, 32), dtype=np.uint8)
    digits[:, 32 - bits:] = np.unpackbits(np.frombuffer(packed, np.uint8), count=n_ids * bits).reshape(-1, bits)
    return np.packbits(digits).view(">u4").astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Write the ids of every text, each ended by ``end_id``, in ascending ``doc_id`` order.

    A NULL text has the end id only; a NULL ``doc_id`` comes first; repeated
    rows are written each for itself. Texts are range-partitioned by
    ``doc_id`` and encoded after that, so each task writes one stretch.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder = encoder(tokenizer_file)
        bits = max(1, (max(text_encoder.tokenizer.get_vocab_size() - 1, end_id)).bit_length())
        end = np.array([end_id], dtype="<u4").tobytes()
        part, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int] = []
        texts: list[bytes] = []

        def closed() -> pa.RecordBatch:
            ids = as_ids(b"".join(texts))
            ends = np.cumsum([len(t) // 4 for t in texts]).tolist()
            row = dict(part=part, block=block, first_id=first, n_ids=len(ids), bits=bits,
                       doc_ids=doc_ids, doc_ends=ends, packed=pack_ids(ids, bits))
            types = dict(part=pa.int32(), block=pa.int32(), bits=pa.int32(), doc_ids=pa.list_(pa.int64()),
                         doc_ends=pa.list_(pa.int64()), packed=pa.binary())
            return pa.RecordBatch.from_arrays(
                [pa.array([v], types.get(k, pa.int64())) for k, v in row.items()], list(row))

        size = 0
        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
            for doc_id, ids in zip(batch.column(0).to_pylist(), text_encoder.encode(batch.column(1).to_pylist())):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= BLOCK_IDS:
                    yield closed()
                    block, first, size, doc_ids, texts = block + 1, first + size, 0, [], []
        if texts:
            yield closed()

    (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.crc32("text"))
     .mapInArrow(blocks, BLOCKS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: its ids and ``start``, the number of ids of all documents before it."""
    files = spark.read.schema(BLOCKS).parquet(path)
    # One row per written file; their running total places each file in the whole.
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (files.groupBy("part").agg(F.sum("n_ids").alias("n"))
              .select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            raw = unpack_ids(row["packed"], row["n_ids"], row["bits"]).tobytes()
            starts = [0, *row["doc_ends"][:-1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array([row["first"] + a for a in starts], pa.int64()),
                 pa.array([b - a for a, b in zip(starts, row["doc_ends"])], pa.int64()),
                 pa.array([raw[4 * a:4 * b] for a, b in zip(starts, row["doc_ends"])], pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])

    placed = files.join(before, "part").select(
        "n_ids", "bits", "doc_ids", "doc_ends", "packed", (F.col("first_id") + F.col("before")).alias("first"))
    return placed.mapInArrow(documents, DOCUMENTS)
