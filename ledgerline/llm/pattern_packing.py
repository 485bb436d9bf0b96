"""Pack tokenised documents into as few training sequences as possible, by length patterns.

Two or three documents whose lengths add up to exactly one sequence waste
nothing. All such patterns are listed, and non-negative least squares finds how
often to use each so that together they use up the histogram of lengths. The
counts are rounded, and the documents left over go where they leave the least space.

Only the histogram comes to the driver, and only the plan goes back: both are
bounded by the sequence length, whatever the number of documents. Each piece
then finds its sequence from its length and its number among pieces of that length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.sizing import broadcast_if_small
from ledgerline.llm.packing import PIECES, cut_documents
from ledgerline.session import new_run_dir

FIT_STEPS = 400

Plan = list[tuple[tuple[int, ...], int]]


def full_patterns(present: np.ndarray, limit: int) -> np.ndarray:
    """All rising triples of lengths that add up to ``limit``; a pair has 0 as its first length."""
    low = np.concatenate([[0], present])
    first, second = (x.ravel() for x in np.meshgrid(low, present, indexing="ij"))
    third = limit - first - second
    known = np.zeros(limit + 1, dtype=bool)
    known[present] = True
    fits = (first <= second) & (second <= third)
    first, second, third = first[fits], second[fits], third[fits]
    return np.stack([first, second, third], axis=1)[known[third]]


def fit_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each pattern: least squares with no count below zero.

    Accelerated projected gradient steps; a pattern touches three lengths only,
    so the matrix is never built.
    """
    n = len(histogram)
    wanted = histogram.astype(float)
    wanted[0] = 0
    weight = (patterns > 0).astype(float)

    def use(counts: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (counts[:, None] * weight).ravel(), n)

    # The largest row sum of the normal matrix bounds its largest eigenvalue.
    step = 1 / (use(np.ones(len(patterns)))[patterns] * weight).sum(axis=1).max()
    counts = ahead = np.zeros(len(patterns))
    speed = 1.0
    for _ in range(FIT_STEPS):
        slope = ((use(ahead) - wanted)[patterns] * weight).sum(axis=1)
        better = np.maximum(ahead - step * slope, 0)
        faster = (1 + (1 + 4 * speed * speed) ** 0.5) / 2
        ahead = better + (speed - 1) / faster * (better - counts)
        counts, speed = better, faster
    return counts


def best_fit(histogram: np.ndarray, limit: int) -> Plan:
    """Place the longest pieces first, each where it leaves the least space; equal sequences are handled as one."""
    with_space = defaultdict(list)  # free tokens: patterns that leave them, with their counts
    for length in np.flatnonzero(histogram)[::-1].tolist():
        left = int(histogram[length])
        for space in range(length, limit):
            held = with_space.get(space)
            while held and left:
                pattern, count = held.pop()
                used = min(count, left)
                if count > used:
                    held.append((pattern, count - used))
                # Several may fit into one sequence.
                each = min(space // length, max(1, left // used))
                with_space[space - each * length].append((pattern + (length,) * each, used))
                left -= used * each
        each = limit // length
        for n, times in ((each, left // each), (left % each, 1)):
            if n and times:
                with_space[limit - n * length].append(((length,) * n, times))
    return [entry for held in with_space.values() for entry in held]


def plan_patterns(histogram: np.ndarray, limit: int) -> Plan:
    """Patterns and how many sequences each fills, which together use ``histogram`` up."""
    left, plan = histogram.astype(np.int64), []
    patterns = full_patterns(np.flatnonzero(left[:limit]), limit)
    if len(patterns):
        counts = fit_counts(patterns, left)
        # Whole counts that keep the running sum, so that many small shares still add up.
        whole = np.diff(np.floor(np.cumsum(counts) + 0.5), prepend=0).astype(np.int64)
        for i in np.flatnonzero(whole).tolist():
            pattern = tuple(x for x in patterns[i].tolist() if x)
            times = min(int(whole[i]), *(int(left[x]) // pattern.count(x) for x in pattern))
            if times > 0:
                plan.append((pattern, times))
                for x in pattern:
                    left[x] -= times
    return plan + best_fit(left, limit)


def _slots(plan: Plan) -> pd.DataFrame:
    """Per length, runs of piece numbers that lie at one offset of consecutive sequences."""
    rows, used, sequence = [], defaultdict(int), 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def piece_lengths(n_tokens: int, limit: int) -> list[int]:
    """Whole sequences, after a shorter first piece if there is a rest."""
    rest = n_tokens % limit
    return [rest] * (rest > 0) + [limit] * (n_tokens // limit)


def _numbered(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Number the pieces of each length on from ``seen``, which is brought up to date."""
    order = np.argsort(lengths, kind="stable")
    ranked = lengths[order]
    numbers = np.empty(len(lengths), dtype=np.int64)
    numbers[order] = np.arange(len(lengths)) - np.searchsorted(ranked, ranked) + seen[ranked]
    seen += np.bincount(lengths, minlength=len(seen))
    return numbers


def pack_by_patterns(docs: DataFrame, tokenizer_file: str, end_id: int = 2, limit: int = 1024) -> DataFrame:
    """One row per piece of every document of ``docs`` (``doc_id``, ``text``), packed tightly.

    Only documents of more than ``limit`` tokens are cut. ``piece`` counts a
    document's pieces from 0, ``start`` is the piece's place in its document,
    ``ids`` its ids as little-endian unsigned 32-bit integers, ``sequence_id``
    and ``offset`` its sequence and place there. ``end_id`` ends every document,
    so a NULL or empty text is one piece of one id. Repeated rows are packed
    each for itself. The list of patterns grows with the square of ``limit``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(limit + 1, dtype=np.int64)
        for batch in cut_documents(batches, tokenizer_file, end_id, lambda n: piece_lengths(n, limit)):
            numbers = _numbered(batch.column("length").to_numpy(), seen)
            yield batch.append_column("task", pa.array(np.full(len(numbers), task, np.int32))) \
                .append_column("number", pa.array(numbers))

    # Written once: a piece keeps its task and number, whatever is computed again later.
    spark, path = docs.sparkSession, f"{new_run_dir(docs.sparkSession, 'pattern-packing')}/pieces"
    schema = PIECES + ", task int, number bigint"
    (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
     .mapInArrow(cut, schema).write.parquet(path))
    pieces = spark.read.schema(schema).parquet(path)

    counts = pieces.groupBy("task", "length").count()
    histogram = np.zeros(limit + 1, dtype=np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("count")).collect():  # one row per length
        histogram[length] = n
    slots = _slots(plan_patterns(histogram, limit))
    # Runs in one order over all lengths, for a binary search.
    width = int(histogram.max()) + 1
    keys = (slots["length"] * width + slots["first"]).to_numpy()
    first, sequence, offset = (slots[c].to_numpy() for c in ("first", "sequence", "offset"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, length * width + number, side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + number - first[run], "offset": offset[run]})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(broadcast_if_small(before), ["task", "length"]).withColumn(
        "place", place("length", F.col("number") + F.col("before")))
    return placed.select("doc_id", F.ceil(F.col("start") / limit).cast("int").alias("piece"), "start", "length", "ids",
                         "doc_tokens", "place.sequence_id", "place.offset")
