"""Compress vectors to short codes: the nearest codebook entry of each part of a vector.

A vector is cut into equal parts, and each part position has a codebook that is
fitted in rounds: assign every part to its nearest entry, then move each entry
to the mean of its parts. All arithmetic is on whole numbers, so the result does
not depend on how the rows are partitioned.

Most parts keep their entry from round to round. Each part therefore remembers,
between rounds, an upper bound on the distance to its own entry, the next
closest entries with a lower bound each, and one outer bound for all other
entries (the adaptive bounds of Drake and Hamerly). When the entries move, the
bounds move with them, and only parts whose bounds overlap are measured again,
exactly. How many close entries are remembered shrinks to what the rounds need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import keep
from ledgerline.plans import fsutil
from ledgerline.session import new_run_dir

# Components from here on would overflow the exact distances.
COMPONENT_LIMIT = 1 << 24
# Share of the re-measured parts that the remembered entries should settle.
SETTLED_SHARE = 0.95
STATE = "vec_id bigint, label bigint, vector binary, near binary, bounds binary, totals array<bigint>"
CODES = "vec_id bigint, label bigint, code binary, error bigint"


def root_down(squares: np.ndarray) -> np.ndarray:
    """The exact whole square roots, rounded down."""
    root = np.sqrt(squares.astype(np.float64)).astype(np.int64)
    root -= root * root > squares
    return root + ((root + 1) ** 2 <= squares)


def root_up(squares: np.ndarray) -> np.ndarray:
    root = root_down(squares)
    return root + (root * root < squares)


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each part to the entries, or to its own list of entries."""
    return ((parts[:, None, :] - entries) ** 2).sum(axis=2)


class PartState:
    """One part position of a batch: its parts, their remembered entries and bounds.

    ``near`` holds each part's own entry and then the next closest ones.
    ``bounds`` holds the upper bound for the own entry, a lower bound for each
    of the others, and the outer bound for every entry that is not listed.
    """

    def __init__(self, parts: np.ndarray, near: np.ndarray, bounds: np.ndarray, largest: int):
        self.parts, self.near, self.bounds, self.largest = parts, near, bounds, largest
        #: How many parts needed 0, 1, ... remembered entries; the last count needed all entries.
        self.needed = np.zeros(near.shape[1] + 1, dtype=np.int64)

    @classmethod
    def first(cls, parts: np.ndarray, entries: np.ndarray, listed: int, largest: int) -> PartState:
        state = cls(parts, np.zeros((len(parts), listed + 1), np.int64), np.zeros((len(parts), listed + 2), np.int64), largest)
        state._measure_all(np.arange(len(parts)), entries)
        return state

    def narrow(self, listed: int) -> None:
        """Remember fewer entries; the outer bound covers those forgotten."""
        if listed + 1 < self.near.shape[1]:
            outer = self.bounds[:, listed + 1:].min(axis=1, keepdims=True)
            self.near = self.near[:, :listed + 1].copy()
            self.bounds = np.hstack([self.bounds[:, :listed + 1], outer])
            self.needed = np.zeros(listed + 2, dtype=np.int64)

    def reassign(self, entries: np.ndarray, moved: np.ndarray) -> None:
        """Find each part's nearest entry after the entries moved by at most ``moved``."""
        bounds = self.bounds
        bounds[:, 0] += moved[self.near[:, 0]]
        bounds[:, 1:-1] -= moved[self.near[:, 1:]]
        bounds[:, -1] -= moved.max()
        np.clip(bounds, 0, self.largest, out=bounds)
        rival = bounds[:, 1:].min(axis=1)
        unsure = np.flatnonzero(bounds[:, 0] >= rival)
        own = ((self.parts[unsure] - entries[self.near[unsure, 0]]) ** 2).sum(axis=1)
        bounds[unsure, 0] = root_up(own)
        unsure = unsure[bounds[unsure, 0] >= rival[unsure]]
        within = bounds[unsure, 0] < bounds[unsure, -1]
        self._measure_listed(unsure[within], entries)
        self._measure_all(unsure[~within], entries)

    def _measure_listed(self, rows: np.ndarray, entries: np.ndarray) -> None:
        needed = (self.bounds[rows, 1:-1] <= self.bounds[rows, :1]).sum(axis=1)
        self.needed += np.bincount(needed, minlength=len(self.needed))
        listed = np.sort(self.near[rows], axis=1)  # so that ties go to the lower index
        self._store(rows, listed, distances(self.parts[rows], entries[listed]))

    def _measure_all(self, rows: np.ndarray, entries: np.ndarray) -> None:
        self.needed[-1] += len(rows)
        squares = distances(self.parts[rows], entries)
        self._store(rows, np.broadcast_to(np.arange(len(entries)), squares.shape), squares)
        n = self.near.shape[1]
        if n < len(entries):
            self.bounds[rows, -1] = root_down(np.partition(squares, n, axis=1)[:, n])
        else:
            self.bounds[rows, -1] = self.largest

    def _store(self, rows: np.ndarray, ids: np.ndarray, squares: np.ndarray) -> None:
        order = np.argsort(squares, axis=1, kind="stable")[:, :self.near.shape[1]]
        ranked = np.take_along_axis(squares, order, axis=1)
        self.near[rows] = np.take_along_axis(ids, order, axis=1)
        self.bounds[rows, 0] = root_up(ranked[:, 0])
        self.bounds[rows, 1:-1] = root_down(ranked[:, 1:])

    def totals(self, n_entries: int) -> np.ndarray:
        """Per entry the number and the sum of its parts."""
        own = self.near[:, 0]
        sums = np.zeros((n_entries, 1 + self.parts.shape[1]), dtype=np.int64)
        np.add.at(sums, own, np.hstack([np.ones((len(own), 1), np.int64), self.parts]))
        return sums


def _matrix(column: pa.Array, dtype: str) -> np.ndarray:
    """The rows of a binary column of equal lengths."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]].view(dtype).reshape(len(column), -1).astype(np.int64)


def _binary(matrix: np.ndarray, dtype: str) -> pa.Array:
    data = np.ascontiguousarray(matrix, dtype=dtype)
    row = data.dtype.itemsize * data.shape[1]
    ends = np.arange(len(data) + 1, dtype=np.int32) * row
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _states(batch: pa.RecordBatch, codebooks: np.ndarray, moved: np.ndarray | None, listed: int,
            dtype: str) -> list[PartState]:
    """The batch's parts, assigned to the codebooks; without ``moved`` nothing is remembered yet."""
    n_parts = len(codebooks)
    largest = np.iinfo(dtype).max
    if moved is None:
        vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, n_parts, -1)
        return [PartState.first(vectors[:, p], codebooks[p], listed, largest) for p in range(n_parts)]
    vectors, near, bounds = (_matrix(batch.column(name), kind).reshape(batch.num_rows, n_parts, -1)
                             for name, kind in (("vector", dtype), ("near", "u1"), ("bounds", dtype)))
    states = [PartState(vectors[:, p], near[:, p].copy(), bounds[:, p].copy(), largest) for p in range(n_parts)]
    for p, state in enumerate(states):
        state.narrow(listed)
        state.reassign(codebooks[p], moved[p])
    return states


def _assign_and_total(codebooks: np.ndarray, moved: np.ndarray | None, listed: int, dtype: str):
    """Reassign all parts; each task's last row holds its totals for the codebooks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("vector", pa.binary()),
                            ("near", pa.binary()), ("bounds", pa.binary()), ("totals", pa.list_(pa.int64()))])
        n_parts, n_entries = codebooks.shape[:2]
        totals, needed = 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            states = _states(batch, codebooks, moved, listed, dtype)
            totals += np.stack([s.totals(n_entries) for s in states])
            needed += sum(s.needed for s in states)
            columns = [_binary(np.hstack([getattr(s, name) for s in states]), kind)
                       for name, kind in (("parts", dtype), ("near", "u1"), ("bounds", dtype))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), *columns, pa.nulls(batch.num_rows, schema[-1].type)], schema=schema)
        if not np.isscalar(totals):
            last = [None] * 5 + [np.concatenate([totals.ravel(), needed]).tolist()]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(last, schema)], schema=schema)
    return run


def _final_codes(codebooks: np.ndarray, moved: np.ndarray, listed: int, dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            states = _states(batch, codebooks, moved, listed, dtype) if batch.num_rows else []
            if states:
                codes = np.stack([s.near[:, 0] for s in states], axis=1)
                error = sum(((s.parts - c[s.near[:, 0]]) ** 2).sum(axis=1) for s, c in zip(states, codebooks))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), _binary(codes, "u1"), pa.array(error)],
                    ["vec_id", "label", "code", "error"])
    return run


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes for all vectors, and the codebooks by part, entry and component.

    ``vectors`` has ``vec_id``, ``label`` (carried along) and ``vector``, an
    array of whole numbers; other columns are ignored. Rows whose vector is NULL
    or holds a NULL are left out; a NULL or repeated id is a row like any other.
    Vectors are filled up with zeros to the longest length and to a multiple
    of ``parts``; if none has a component, there are no codes. A component of
    2^24 or more in size is an error.

    Each codebook starts as that part of the ``entries`` vectors with the
    smallest ids (fewer, if there are fewer). Ties go to the lower entry, means
    are rounded down, and an entry without parts stays. The result has
    ``vec_id``, ``label``, ``code`` (one byte for each part) and ``error``, the
    squared distance between the vector and what its code stands for.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code byte holds 1 to 256 entries")
    spark = vectors.sparkSession
    known = (vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"),
                            F.col("vector").cast("array<bigint>").alias("vector"))
             .where(F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)))
    size = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    shortest, longest, largest = known.agg(F.min(F.size("vector")), F.max(F.size("vector")), F.max(size)).first()
    if not longest:
        return spark.createDataFrame([], CODES), np.zeros((parts, 0, 0), np.int64)
    if largest >= COMPONENT_LIMIT:
        raise ValueError(f"a component of {largest} is too large for exact distances")
    width = -(-longest // parts) * parts
    if shortest < width:
        filled = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector")))
        known = known.withColumn("vector", filled)
    # Two bytes hold all distances of ordinary embeddings.
    dtype = "<i2" if 2 * (largest + 1) * (width // parts) ** 0.5 < 2 ** 15 - 1 else "<i4"

    first = known.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    codebooks = np.array([r[0] for r in first], dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    n_entries = len(first)
    listed = min(max(1, entries // 4), n_entries - 1)
    run, state, moved = new_run_dir(spark, "vector-codes"), known, None
    files, folder = fsutil._fs_and_path(spark, run)
    for i in range(rounds):
        path = f"{run}/{i}"
        state.mapInArrow(_assign_and_total(codebooks, moved, listed, dtype), STATE).write.parquet(path)
        files.delete(folder.suffix(f"/{i - 1}"), True)  # the round before is no longer needed
        stored = spark.read.schema(STATE).parquet(path)
        sums = (stored.where(F.col("totals").isNotNull()).select(F.posexplode("totals").alias("at", "n"))
                .groupBy("at").agg(F.sum("n").alias("n")).orderBy("at").collect())
        flat = np.array([r["n"] for r in sums], dtype=np.int64)
        needed = flat[parts * n_entries * (1 + width // parts):]
        totals = flat[:len(flat) - len(needed)].reshape(parts, n_entries, -1)
        count = totals[:, :, :1]
        means = np.where(count > 0, totals[:, :, 1:] // np.maximum(count, 1), codebooks)
        moved = root_up(((means - codebooks) ** 2).sum(axis=2))
        codebooks = means
        if i:
            enough = int(np.searchsorted(np.cumsum(needed), SETTLED_SHARE * needed.sum()))
            listed = min(listed, max(entries // 8, enough, 1))
        state = stored.where(F.col("totals").isNull())
    codes = keep(state.mapInArrow(_final_codes(codebooks, moved, listed, dtype), CODES))
    files.delete(folder.suffix(f"/{rounds - 1}"), True)
    return codes, codebooks
