"""The trie of all conversation beginnings, with counts for every node.

Conversations are sorted by their turns, so those that begin alike lie side by
side, and are cut into blocks of bounded size. Each block is indexed
vertically: a bitmap for each turn at each position holds the conversations of
the block that have it there. Going down from the root, a node's members
intersected with these bitmaps are its children's members.

Only beginnings that two neighbouring blocks share are spread over blocks.
Every count is a sum over blocks, so these few nodes are merged at the end; all
others are complete in their block. Texts stay where they are: only hashes
and word counts of the turns are shuffled.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.sizing import broadcast_if_small
from ledgerline.llm.tables import keep

# Conversations, and turns, that one block indexes.
BLOCK_CONVERSATIONS = 2_048
BLOCK_TURNS = 200_000
WORD = r"[^\x20\x09-\x0D]+"
NODE_FIELDS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
# A node that several blocks share has a key, and its ends as text instead of their hash.
NODE = pa.schema([(name, pa.int64()) for name in NODE_FIELDS] + [
    ("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()), ("ends", pa.string()), ("block", pa.int64())])
NODE_DDL = ", ".join(f"{name} bigint" for name in NODE_FIELDS) + \
    ", ends_sha256 string, key binary, parent_key binary, ends string, block bigint"

Path = list[tuple[int, int, int]]  # a turn is two hashes and its number of words


def common_turns(a: Path, b: Path) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def _keys(path: Path, depth: int) -> list[bytes]:
    """Keys of the path's beginnings of 0 to ``depth`` turns."""
    running = hashlib.blake2b(digest_size=16)
    keys = [running.digest()]
    for turn in path[:max(0, depth)]:
        running.update(repr(turn).encode())
        keys.append(running.digest())
    return keys[:depth + 1]


def block_nodes(ids: list[int], paths: list[Path], before: int, after: int, block: int) -> dict[str, list]:
    """All nodes of one block of conversations, sorted by path and id.

    ``before`` is how many turns the first conversation shares with the one
    before the block, ``after`` the same for the last and the one that follows; -1
    if there is none.
    """
    postings: dict[tuple, int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for i, path in enumerate(paths):
        bit = 1 << i
        for position in enumerate(path):
            postings[position] |= bit
        ending[len(path)] |= bit
    last = 1 << len(paths) - 1
    keys_before, keys_after = _keys(paths[0], before), _keys(paths[-1], after)

    out = {name: [] for name in NODE.names}
    parents, shared_before, stack = [], [], [((1 << len(paths)) - 1, 0, -1)]
    while stack:
        members, depth, parent = stack.pop()
        node = len(parents)
        ends = members & ending.get(depth, 0)
        open_before, open_after = members & 1 and depth <= before, members & last and depth <= after
        key = keys_before[depth] if open_before else keys_after[depth] if open_after else None
        words = paths[(members & -members).bit_length() - 1][depth - 1][2] if depth else 0
        found, rest = [], ends
        while rest:
            low = rest & -rest
            found.append(ids[low.bit_length() - 1])
            rest ^= low
        text = ",".join(map(str, found))
        n = members.bit_count()
        parents.append(parent)
        shared_before.append(bool(open_before))
        for name, value in zip(NODE.names, (
                found[0] if found else None, depth, None, n, 0, int(ends == members and not open_after),
                # A shared node is counted once, in the first block that has it.
                (n - (not open_before)) * words, None if key else hashlib.sha256(text.encode()).hexdigest(),
                key, out["key"][parent] if parent >= 0 else None, text if key else None, block)):
            out[name].append(value)
        rest = members ^ ends
        while rest:
            turn = paths[(rest & -rest).bit_length() - 1][depth]
            child = members & postings[depth, turn]
            stack.append((child, depth + 1, node))
            rest ^= child

    # Children follow their parents, so going back adds up whole subtrees.
    smallest = out["conv_id"]
    for node in range(len(parents) - 1, 0, -1):
        parent = parents[node]
        if smallest[parent] is None or smallest[node] < smallest[parent]:
            smallest[parent] = smallest[node]
        out["n_children"][parent] += not shared_before[node]
        out["n_leaves"][parent] += out["n_leaves"][node]
        out["saved_tokens"][parent] += out["saved_tokens"][node]
    out["parent_conv_id"] = [None if p < 0 else smallest[p] for p in parents]
    return out


def _index_blocks(edges: dict[int, tuple[int, int]], most: int):
    """Cut each task's sorted conversations into blocks; ``edges`` has what neighbouring tasks share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        before, after_all = edges.get(task, (-1, -1))
        ids, paths, n_turns, block = [], [], 0, task << 32
        for batch in batches:
            turns = batch.column("turns")
            steps = list(zip(*(turns.flatten().field(i).to_pylist() for i in range(3))))
            start = 0
            for conv_id, size in zip(batch.column("conv_id").to_pylist(), turns.value_lengths().to_pylist()):
                path = steps[start:start + size]
                start += size
                if len(ids) == most or n_turns >= BLOCK_TURNS:
                    after = common_turns(paths[-1], path)
                    yield pa.RecordBatch.from_pydict(block_nodes(ids, paths, before, after, block), schema=NODE)
                    ids, paths, n_turns, before, block = [], [], 0, after, block + 1
                ids.append(conv_id)
                paths.append(path)
                n_turns += size
        if ids:
            yield pa.RecordBatch.from_pydict(block_nodes(ids, paths, before, after_all, block), schema=NODE)
    return run


def _merge_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the rows of each shared node, which come in order of key and block."""
    node, digest = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest(), "ends": None}], schema=NODE)

    for batch in batches:
        for row in batch.to_pylist():
            if node is None or row["key"] != node["key"]:
                if node is not None:
                    yield finished()
                node, digest, any_ends = row, hashlib.sha256(row["ends"].encode()), bool(row["ends"])
                continue
            node["conv_id"] = min(node["conv_id"], row["conv_id"])
            for name in NODE_FIELDS[3:]:
                node[name] += row[name]
            if row["ends"]:
                digest.update((("," if any_ends else "") + row["ends"]).encode())
                any_ends = True
    if node is not None:
        yield finished()


def _shared_with_neighbours(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """Per task, the turns that its first and last conversation share with the tasks beside it."""
    ends = ordered.groupBy(F.spark_partition_id().alias("task")).agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    same = F.zip_with(F.lag("last").over(Window.orderBy("task")), "first", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, F.lit(False))
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("first"))
    # One row per task, and only numbers reach the driver.
    rows = ends.select("task", F.when(same.isNotNull(), shared).otherwise(-1).alias("shared")).orderBy("task").collect()
    before = [r["shared"] for r in rows]
    return {r["task"]: edge for r, edge in zip(rows, zip(before, before[1:] + [-1]))}


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                block_conversations: int = BLOCK_CONVERSATIONS) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken in
    order of ``turn`` (NULL first); those of one number follow in a fixed order of
    their contents, and repeated rows are turns of their own. A NULL role or text
    equals an empty one; rows without ``conv_id`` are left out. ``conversations``
    may name further ``conv_id``s that have no turns. ``block_conversations``
    bounds a bitmap's length; it has no effect on the result.

    The root, of depth 0, is the beginning without turns. ``conv_id`` is the
    smallest conversation that starts with the node, ``parent_conv_id`` that of
    the node one turn shorter, and ``n_convs`` how many start with it.
    ``n_children`` counts the nodes one turn longer, ``n_leaves`` those without
    children in the subtree. ``saved_tokens`` are the words that need no second
    reading if equal beginnings of the subtree are read once. ``ends_sha256`` is
    the hash of the ids, ascending and joined by commas, of the conversations
    that end here. No conversations give no nodes.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    step = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("second hash"), role, text).alias("b"),
                    F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    steps = turns.select(F.col("conv_id").cast("bigint"), step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    paths = (steps.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
             .agg(F.array_sort(F.collect_list("step")).alias("turns"))
             .withColumn("turns", F.transform("turns", lambda t: F.struct(t["a"], t["b"], t["words"]))))
    # Stored once: the tasks that index the blocks must be those whose neighbours were compared.
    ordered = keep(paths.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id"))
    nodes = keep(ordered.mapInArrow(_index_blocks(_shared_with_neighbours(ordered), block_conversations), NODE_DDL))
    shared = keep(nodes.where(F.col("key").isNotNull()).repartition("key").sortWithinPartitions("key", "block")
                  .mapInArrow(_merge_shared, NODE_DDL))
    parents = broadcast_if_small(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent")))
    return (nodes.where(F.col("key").isNull()).unionByName(shared).join(parents, "parent_key", "left")
            .withColumn("parent_conv_id", F.coalesce("shared_parent", "parent_conv_id"))
            .select(*NODE_FIELDS, "ends_sha256"))
