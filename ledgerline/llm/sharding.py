"""Deal documents to shards of nearly equal bytes, equal texts together.

Groups of equal texts cannot be divided, so this is number partitioning. The
differencing method of Karmarkar and Karp keeps partial partitions of the
groups, takes the two with the largest spread between shards, and combines
them in opposite order: the fullest shard of one with the emptiest of the
other. Each task does so for its own groups; the few partial partitions that
tasks leave, one each, are combined in the same way at the end.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import keep

# Groups differenced at once in a task.
GROUPS_AT_ONCE = 50_000
# Rows numbered in one window group.
ROWS_PER_BUCKET = 20_000


def differencing(items: Sequence[Sequence[int]], shards: int) -> tuple[list[int], list[list[int]]]:
    """Combine partial partitions into one.

    ``items`` holds up to ``shards`` sizes for each partial partition. Returns
    the final size of each shard and, for each item, the shard that each of
    its sizes went to. Ties are broken by order, so the result is fixed.
    """
    heap = []
    for i, sizes in enumerate(items):
        # (size, what it holds); what it holds is None, a part of an item, or a pair of such.
        parts = sorted([(0, None)] * (shards - len(sizes)) + [(s, (i, j, None)) for j, s in enumerate(sizes)],
                       key=lambda part: part[0])
        heap.append((parts[0][0] - parts[-1][0], i, parts))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, one = heapq.heappop(heap)
        _, _, other = heap[0]
        parts = [(a + b, (x, y) if x and y else x or y) for (a, x), (b, y) in zip(one, reversed(other))]
        parts.sort(key=lambda part: part[0])
        heapq.heapreplace(heap, (parts[0][0] - parts[-1][0], i, parts))
    placed = [[0] * len(sizes) for sizes in items]
    final = heap[0][2] if heap else [(0, None)] * shards
    for shard, (_, holds) in enumerate(final):
        stack = [holds] if holds else []
        while stack:
            top = stack.pop()
            if len(top) == 3:
                placed[top[0]][top[1]] = shard
            else:
                stack += top
    return [size for size, _ in final], placed


def shard_by_bytes(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Give each row of ``docs`` (``doc_id``, ``text``) a shard and a slot.

    ``size`` is the text's UTF-8 bytes plus one (a NULL text has none), and the
    sums of ``size`` are nearly equal between shards, as far as groups of equal
    texts allow. ``slot`` numbers a shard's rows from 0 in a fixed order.
    """
    rows = keep(docs.select(
        F.col("doc_id"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("text_crc32"),
        F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_key")))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, sums = TaskContext.get().partitionId(), [0] * shards
        for frame in frames:
            for groups in (frame[i:i + GROUPS_AT_ONCE] for i in range(0, len(frame), GROUPS_AT_ONCE)):
                sizes, placed = differencing([[s] for s in groups["bytes"].tolist()], shards)
                # The fullest shard of these groups goes to the emptiest so far.
                emptiest = sorted(range(shards), key=sums.__getitem__)
                fullest = sorted(range(shards), key=sizes.__getitem__, reverse=True)
                slot_of = dict(zip(fullest, emptiest))
                for shard, size in enumerate(sizes):
                    sums[slot_of[shard]] += size
                yield pd.DataFrame({"text_key": groups["text_key"], "bytes": groups["bytes"], "task": task,
                                    "part": [slot_of[p[0]] for p in placed]})

    groups = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    dealt = keep(groups.mapInPandas(deal, "text_key bigint, bytes bigint, task int, part int"))
    # One partial partition per task: at most tasks x shards rows reach the driver.
    totals: dict[int, list[int]] = {}
    for row in dealt.groupBy("task", "part").agg(F.sum("bytes").alias("bytes")).collect():
        totals.setdefault(row["task"], [0] * shards)[row["part"]] = row["bytes"]
    tasks = sorted(totals)
    _, placed = differencing([totals[t] for t in tasks], shards)
    final = docs.sparkSession.createDataFrame(
        [(t, part, shard) for t, parts in zip(tasks, placed) for part, shard in enumerate(parts)],
        "task int, part int, shard int")
    where = dealt.join(F.broadcast(final), ["task", "part"]).select("text_key", "shard")
    return _numbered(rows.join(where, "text_key"), rows.count()).select(
        "doc_id", "size", "text_crc32", "shard", "slot")


def _numbered(rows: DataFrame, n_rows: int) -> DataFrame:
    """Number each shard's rows: buckets of bounded size, each starting where the one before ends."""
    rows = keep(rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(n_rows // ROWS_PER_BUCKET + 1))))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
              .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("place", F.row_number().over(within) - 1).join(starts, ["shard", "bucket"])
            .withColumn("slot", (F.col("first") + F.col("place")).cast("bigint")))
