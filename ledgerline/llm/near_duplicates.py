"""Near-duplicate documents: MinHash candidates, exact links, connected components.

1. Each document becomes its set of word shingles and a signature, the minima
   of many universal hash functions over the set. Documents with equal sets
   are one class, and only its first document goes on.
2. Signatures are cut into bands. Documents that agree in a band share a
   bucket. In each bucket all are paired with one centre, not with each other.
3. Pairs whose signatures are too far apart are left out; the others are
   confirmed on the full sets.
4. Alternating star steps turn links into components. Where a bucket still
   holds several components, its documents meet in tiles of bounded size, first
   by signature and then by full sets, so a link that misses the centre is not
   lost. A tile reports enough links to join what belongs together, not all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.components import connected_components
from ledgerline.llm.tables import keep, keep_small, with_ids
from ledgerline.llm.words import ascii_lower, mix, shingle_sets, slices

SHINGLE_WORDS = 5
# A pair at 80 % similarity shares no band with a chance of one in 100,000, at 85 % of one in 10 million.
BANDS, ROWS_PER_BAND = 30, 5
# How far below the wanted similarity a signature's estimate may lie: over 5 standard deviations.
ESTIMATE_MARGIN = 0.17
# Documents of a bucket that are compared with each other in one tile are at most about twice as many.
TILE_DOCS = 2_000
# The same for the shingles of documents whose full sets are compared in one tile.
TILE_SHINGLES = 1_000_000
TILE = ["bucket", "low", "high"]
SKETCH = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, signature binary"

_numbers = mix(np.arange(5001, 5001 + 2 * BANDS * ROWS_PER_BAND, dtype=np.uint64))
FACTORS = (_numbers[::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
SHIFTS = (_numbers[1::2] >> np.uint64(32)).astype(np.uint32)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The least value of ``factor * x + shift`` modulo 2**32 over each set (none may be empty)."""
    low = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    return np.stack([np.minimum.reduceat(low * a + b, starts) for a, b in zip(FACTORS, SHIFTS)], axis=1)


def sketches(docs: DataFrame) -> DataFrame:
    """Per document the size and a 128-bit key of its shingle set, its band keys and a byte of each minimum."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [ascii_lower(t) for t in batch.column(1).to_pylist()]
            for a, b in slices(texts):
                sets = shingle_sets(texts[a:b], SHINGLE_WORDS)
                full = [i for i, s in enumerate(sets) if len(s)]
                n = len(sets)
                keys, bands = np.zeros((n, 2), np.uint64), [None] * n
                minima: list[bytes | None] = [None] * n
                if full:
                    least = signatures([sets[i] for i in full])
                    codes = mix(np.arange(1, BANDS * ROWS_PER_BAND + 1, dtype=np.uint64))
                    with np.errstate(over="ignore"):
                        joined = mix((mix(least + np.uint64(1)) * codes).reshape(-1, BANDS, ROWS_PER_BAND)
                                     .sum(axis=2, dtype=np.uint64)).view(np.int64)
                        for i, own, row in zip(full, joined.tolist(), least.astype(np.uint8)):
                            bands[i], minima[i] = own, row.tobytes()
                            keys[i] = sets[i].sum(dtype=np.uint64), mix(sets[i]).sum(dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(keys[:, 0].view(np.int64)), pa.array(keys[:, 1].view(np.int64)),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(minima, pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(sketch, SKETCH)


@F.pandas_udf(T.DoubleType())
def _agreement(one: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([float(np.mean(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)))
                      for a, b in zip(one, other)], dtype="float64")


@F.pandas_udf(T.LongType())
def _shared(one: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), True))
                      for a, b in zip(one, other)], dtype="int64")


def _full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingle sets of some documents, as sorted 64-bit hashes."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [ascii_lower(t) for t in batch.column(1).to_pylist()]
            for a, b in slices(texts):
                sets = [s.tobytes() for s in shingle_sets(texts[a:b], SHINGLE_WORDS)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(sets, pa.binary())],
                                                 ["id", "shingles"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string"))
            .join(ids, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(shingle, "id bigint, shingles binary"))


def _confirmed(docs: DataFrame, firsts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``u``, ``v`` whose full sets are similar enough."""
    marks = firsts.select("doc_id", "signature", "n_shingles")
    u = marks.select(F.col("doc_id").alias("u"), F.col("signature").alias("su"), F.col("n_shingles").alias("nu"))
    v = marks.select(F.col("doc_id").alias("v"), F.col("signature").alias("sv"), F.col("n_shingles").alias("nv"))
    likely = keep(pairs.distinct().join(u, "u").join(v, "v")
                  .where(100 * F.least("nu", "nv") >= percent * F.greatest("nu", "nv"))
                  .where(_agreement("su", "sv") >= percent / 100 - ESTIMATE_MARGIN).select("u", "v", "nu", "nv"))
    ids = likely.select(F.col("u").alias("id")).union(likely.select("v")).distinct()
    sets = keep(_full_sets(docs, ids))
    both = (likely.join(sets.select(F.col("id").alias("u"), F.col("shingles").alias("a")), "u")
            .join(sets.select(F.col("id").alias("v"), F.col("shingles").alias("b")), "v")
            .withColumn("shared", _shared("a", "b")))
    return keep(both.where(100 * F.col("shared") >= percent * (F.col("nu") + F.col("nv") - F.col("shared")))
                .select("u", "v"))


def _near(i: int, marks: np.ndarray, sizes: np.ndarray, groups: np.ndarray, percent: int) -> np.ndarray:
    """Those documents after the ``i``-th, and of another group, that its signature and size allow to be linked."""
    rest = i + 1 + np.flatnonzero((groups[i + 1:] != groups[i])
                                  & (100 * np.minimum(sizes[i + 1:], sizes[i])
                                     >= percent * np.maximum(sizes[i + 1:], sizes[i])))
    return rest[(marks[rest] == marks[i]).mean(axis=1) >= percent / 100 - ESTIMATE_MARGIN]


def _close_documents(rows: list[tuple], percent: int) -> Iterator[tuple]:
    """Those documents of a tile that may be linked with one of another component."""
    ids, components, sizes, marks = zip(*rows)
    components, sizes = np.array(components), np.array(sizes)
    marks = np.frombuffer(b"".join(marks), np.uint8).reshape(len(ids), -1)
    close = np.zeros(len(ids), dtype=bool)
    for i in range(len(ids) - 1):
        near = _near(i, marks, sizes, components, percent)
        close[near] = True
        close[i] |= len(near) > 0
    return ((ids[i], int(components[i])) for i in np.flatnonzero(close))


def _joining_links(rows: list[tuple], percent: int) -> Iterator[tuple]:
    """Links, confirmed on the full sets, that join all linked documents of a tile."""
    ids, components, marks, sets = zip(*rows)
    marks = np.frombuffer(b"".join(marks), np.uint8).reshape(len(ids), -1)
    sets = [np.frombuffer(s, np.uint64) for s in sets]
    sizes = np.array([len(s) for s in sets])
    codes = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
    held = np.zeros(sizes.sum(), dtype=bool)
    groups = np.unique(components, return_inverse=True)[1]
    for i in range(len(ids) - 1):
        near = _near(i, marks, sizes, groups, percent)
        if not len(near):
            continue
        held[codes[i]] = True
        shared = np.add.reduceat(held[np.concatenate([codes[j] for j in near])],
                                 np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
        held[codes[i]] = False
        for j in near[100 * shared >= percent * (sizes[i] + sizes[near] - shared)]:
            if groups[i] != groups[j]:
                groups[groups == groups[j]] = groups[i]
                yield ids[i], ids[j]


def _tiled(rows: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Part each ``bucket`` so that every two of its documents meet in a tile of about twice ``limit`` at most."""
    parts = rows.groupBy("bucket").agg(F.ceil(F.sum(weight) / limit).alias("parts"))
    own, other = F.pmod(F.xxhash64("doc_id"), "parts"), F.col("other")
    return (rows.join(parts, "bucket").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumns({"low": F.least(own, other), "high": F.greatest(own, other)}).drop("parts", "other"))


def _per_tile(rows: DataFrame, work: Callable, percent: int, names: list[str]) -> DataFrame:
    """Apply ``work`` to the rows of each tile; its results are whole numbers."""
    columns = [c for c in rows.columns if c not in TILE]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in zip(*(c.to_pylist() for c in batch.columns)))
        for tile, own in groupby(lines, lambda line: line[:3]):
            found = [(*tile, *result) for result in work([line[3:] for line in own], percent)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], [*TILE, *names])

    return (rows.select(*TILE, *columns).repartition(*TILE).sortWithinPartitions(*TILE)
            .mapInArrow(run, ", ".join(f"{c} bigint" for c in [*TILE, *names])))


def _links_within_buckets(docs: DataFrame, firsts: DataFrame, placed: DataFrame, n_placed: int,
                          percent: int) -> DataFrame:
    """Links between documents that share a bucket but not yet a component; ``placed`` has ``n_placed`` rows."""
    split = (placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                          F.count("*").alias("n"))
             .where("least < most and n > 2").select("bucket"))
    marks = firsts.select("doc_id", "n_shingles", "signature")
    tiled = _tiled(placed.join(split, "bucket", "left_semi"), F.lit(1), TILE_DOCS).join(marks, "doc_id")
    close = keep_small(_per_tile(tiled.select(*TILE, "doc_id", "component", "n_shingles", "signature"),
                                 _close_documents, percent, ["doc_id", "component"]), n_placed)
    sets = _full_sets(docs, close.select(F.col("doc_id").alias("id")).distinct()).withColumnRenamed("id", "doc_id")
    # Full sets take far more room than signatures, so each tile is parted again by their sizes.
    apart = _tiled(close.select(F.xxhash64(*TILE).alias("bucket"), "doc_id", "component").join(marks, "doc_id"),
                   F.col("n_shingles"), TILE_SHINGLES)
    return keep_small(_per_tile(
        apart.join(sets, "doc_id").select(*TILE, "doc_id", "component", "signature", "shingles"),
        _joining_links, percent, ["u", "v"]).select("u", "v").distinct(), n_placed)


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets overlap in at least ``percent`` percent of their union.

    ``docs`` has ``doc_id`` and ``text``. Returns for each row ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` that links lead to) and ``kept``,
    true for that document. NULL and empty texts have no shingles and stand
    alone. Rows that repeat a ``doc_id`` share its component.
    """
    all_sketches = keep(sketches(docs))
    n_docs = all_sketches.count()
    filled = all_sketches.where("n_shingles > 0")
    # Documents with equal sets are one class, held by its smallest id.
    classes = keep_small(filled.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first")), n_docs)
    firsts = keep_small(filled.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
                        .dropDuplicates(["doc_id"]), n_docs)
    buckets = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    centres = (buckets.groupBy("bucket").agg(F.min("doc_id").alias("centre"), F.count("*").alias("n"))
               .where("n > 1").select("bucket", "centre"))
    shared = keep_small(buckets.join(centres, "bucket"), BANDS * n_docs)
    n_shared = shared.count()
    links = _confirmed(docs, firsts, shared.where("doc_id <> centre")
                       .select(F.col("centre").alias("u"), F.col("doc_id").alias("v")), percent)
    groups = keep_small(connected_components(links), n_docs)

    placed = keep_small(shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")), n_shared)
    more = _links_within_buckets(docs, firsts, placed, n_shared, percent)
    if not more.isEmpty():
        groups = keep_small(connected_components(links.union(more)), n_docs)

    labels = classes.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        "set_a", "set_b", F.col("n_shingles").alias("n"), F.coalesce("component", "first").alias("component"))
    same = [all_sketches[c] == labels[c] for c in ("set_a", "set_b")]
    return (all_sketches.join(labels, [*same, all_sketches["n_shingles"] == labels["n"]], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The rows of ``docs`` with one document of each group, and all their columns; repeated rows go too."""
    kept = keep(near_duplicates(docs, percent).where("kept").select("doc_id"))
    out = with_ids(docs, kept)
    return out if kept.count() == kept.distinct().count() else out.dropDuplicates()
