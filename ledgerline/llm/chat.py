"""Collapse logged snapshots of growing conversations, then render the rest.

A chat logger that saves the whole conversation after each turn leaves many
conversations that are beginnings of longer ones. A rolling hash over the
turns gives every beginning a key; a conversation whose own key is a shorter
beginning of another one is dropped by an anti-join, and of equal
conversations the one with the smallest id stays. No two conversations are
compared with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import keep

TURN_FORMAT = "<|%s|>\n%s\n"


def _prefix_keys(conversations: DataFrame) -> DataFrame:
    """One row per turn with the 128-bit key of the conversation up to and including it.

    A turn's hash depends on its place, so the key can roll on by one XOR a turn.
    """
    turns = conversations.select("conv_id", F.size("turns").alias("n_turns"), F.posexplode("turns").alias("place", "turn"))
    # A NULL role or text hashes unlike an empty one: its presence is part of the key.
    parts = [F.col("place"), *(x for c in ("role", "text") for x in (F.col(f"turn.{c}").isNull(), F.col(f"turn.{c}")))]
    hashed = turns.select("conv_id", "n_turns", (F.col("place") + 1).alias("length"),
                          *[F.xxhash64(F.lit(seed), *parts).alias(name) for name, seed in (("a", 1), ("b", 2))])
    so_far = Window.partitionBy("conv_id").orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hashed.select("conv_id", "n_turns", "length", F.struct(
        "length", *[F.bit_xor(c).over(so_far).alias(c) for c in ("a", "b")]).alias("key"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Keep the conversations that are no beginning of another, rendered as one text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken
    in order of ``turn``, then role and text; exactly repeated rows count once;
    rows without ``conv_id`` are left out. A NULL role is rendered as
    ``unknown`` and a NULL text as nothing. Returns ``conv_id``, ``n_turns``
    and ``text``. A conversation must fit into one row, as its text does.
    """
    whole = (turns.where(F.col("conv_id").isNotNull())
             .groupBy("conv_id").agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns")))
    whole = keep(whole)
    keys = keep(_prefix_keys(whole))
    # Of equal conversations the first stays; this also leaves one row per key for the anti-join.
    first = keys.where("length = n_turns").groupBy("key").agg(F.min("conv_id").alias("conv_id"))
    shorter = keys.where("length < n_turns").select("key").distinct()
    maximal = first.join(shorter, "key", "left_anti").select("conv_id")
    rendered = F.array_join(F.transform("turns", lambda t: F.format_string(
        TURN_FORMAT, F.coalesce(t["role"], F.lit("unknown")), F.coalesce(t["text"], F.lit("")))), "")
    return whole.join(maximal, "conv_id", "left_semi").select("conv_id", F.size("turns").alias("n_turns"),
                                                              rendered.alias("text"))
