"""Prefix trie of conversations: which openings are shared, and what sharing them saves.

A node is a distinct sequence of first turns (role and text); its members are the
conversations that start with it.  Training or serving a shared opening once, instead of
once for each member, saves its text for all members but one.

Conversations are cut into blocks of ``WIDTH`` turns, each turn in a column of its own.  One
``ROLLUP`` over these columns aggregates all prefixes of all blocks together, and
``grouping_id`` tells how many turns a group holds.  A block continues the node where the
block before it ended: that node's digest is part of the block's key, so no block waits for
another, however long a conversation is.

A digest is 128 bits wide: the exclusive or of two hashes of every turn at its position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobspark.operators.scans import rank_in_series
from lobspark.session import materialize

WIDTH = 8
COLUMNS = [f"t{i}" for i in range(1, WIDTH + 1)]
# Tuning only: turn numbers, blocks and ids handled by one window, group or text.
TURN_SLICE, BLOCK_SLICE, ID_SLICE = 4096, 1024, 4096
FIRST = -(1 << 62)
NODE = ["depth", "x1", "x2"]
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``role`` and ``text`` (null: empty) with the 1-based ``position`` of each
    row in its conversation by ``turn``, null first; equal turns go by role, then text.
    Rows without ``conv_id`` are left out."""
    filled = turns.filter("conv_id is not null").select(
        "conv_id", F.coalesce(F.col("turn").cast("bigint"), F.lit(FIRST)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    tied = filled.withColumn("tie", F.struct("role", "text"))
    return rank_in_series(tied, ["conv_id"], "turn", "tie", TURN_SLICE, out="position").select(
        "conv_id", "position", "role", "text")


def turn_blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and block: the digest ``k1``, ``k2`` of the turns before the
    block, its turns in ``t1``, ``t2``, ..., their number ``size`` and ``more``, whether the
    conversation goes on after it."""
    hashed = number_turns(turns).select(
        "conv_id", "position", F.floor((F.col("position") - 1) / WIDTH).alias("block"),
        F.struct(F.xxhash64("position", "role", "text").alias("a"),
                 F.xxhash64(F.lit("second"), "text", "position", "role").alias("b"),
                 F.length("text").alias("chars")).alias("turn"))
    # a row without a turn, so that every conversation has a first block
    started = conversations.filter("conv_id is not null").select("conv_id", F.lit(0).cast("bigint").alias("block"))
    packed = materialize(hashed.unionByName(started, allowMissingColumns=True).groupBy("conv_id", "block").agg(
        F.array_sort(F.collect_list(F.when(F.col("position").isNotNull(), F.struct("position", "turn")))).alias("turns"),
        F.coalesce(F.bit_xor("turn.a"), F.lit(0)).alias("x1"), F.coalesce(F.bit_xor("turn.b"), F.lit(0)).alias("x2")),
        "trie-blocks")

    sliced = packed.withColumn("part", F.floor(F.col("block") / BLOCK_SLICE))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sliced.groupBy("conv_id", "part").agg(
        F.bit_xor("x1").alias("x1"), F.bit_xor("x2").alias("x2"), F.max("block").alias("last")).select(
        "conv_id", "part", F.bit_xor("x1").over(earlier).alias("before1"), F.bit_xor("x2").over(earlier).alias("before2"),
        F.max("last").over(Window.partitionBy("conv_id")).alias("last"))
    within = Window.partitionBy("conv_id", "part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    digest = lambda before, own: F.coalesce(before, F.lit(0)).bitwiseXOR(F.coalesce(F.bit_xor(own).over(within), F.lit(0)))
    return sliced.join(parts, ["conv_id", "part"]).select(
        "conv_id", "block", digest(F.col("before1"), "x1").alias("k1"), digest(F.col("before2"), "x2").alias("k2"),
        *(F.get("turns", F.lit(i))["turn"].alias(name) for i, name in enumerate(COLUMNS)),
        F.size("turns").alias("size"), (F.col("block") < F.col("last")).alias("more"))


def roll_up(rows: DataFrame, measures: str) -> DataFrame:
    """``measures`` of every prefix of the turn columns within each block, where ``level``
    is the number of turns; a prefix of no turns is kept in the first block only."""
    names = ", ".join(COLUMNS)
    groups = rows.sparkSession.sql(
        f"SELECT block, k1, k2, {names}, {WIDTH} - bit_count(grouping_id()) AS level, {measures} "
        f"FROM {{rows}} GROUP BY block, k1, k2, ROLLUP ({names})", rows=rows)
    # shorter conversations fill up with nulls, which are no turns
    return groups.filter(F.when(F.col("level") == 0, F.col("block") == 0).otherwise(last_turn().isNotNull()))


def last_turn() -> Column:
    return F.get(F.array(*COLUMNS), F.col("level") - 1)


def node_digest(half: str, key: str) -> Column:
    """Digest of all turns of a node: that of its block's key and of its turns in the block."""
    return F.aggregate(F.array(*COLUMNS), F.col(key), lambda x, turn: x.bitwiseXOR(F.coalesce(turn[half], F.lit(0))))


def trie_nodes(blocks: DataFrame) -> DataFrame:
    """One row per node with its members, its digest ``x1``, ``x2`` and its parent's
    ``p1``, ``p2``."""
    grouped = roll_up(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs, max(size + int(more)) AS longest")
    chars = F.coalesce(last_turn()["chars"], F.lit(0))
    without_last = lambda x, half: F.col(x).bitwiseXOR(F.coalesce(last_turn()[half], F.lit(0)))
    return grouped.withColumns({
        "depth": F.col("block") * WIDTH + F.col("level"), "x1": node_digest("a", "k1"), "x2": node_digest("b", "k2"),
        "saved": (F.col("n_convs") - 1) * chars, "leaves": (F.col("longest") == F.col("level")).cast("bigint"),
    }).withColumns({"p1": without_last("x1", "a"), "p2": without_last("x2", "b")}).drop("longest")


def later_blocks(nodes: DataFrame) -> DataFrame:
    """``saved`` and ``leaves`` summed over all blocks that continue a node, per such node.

    Each round adds what lies twice as many blocks below, so the number of rounds is the
    logarithm of the longest conversation."""
    own = nodes.filter("block > 0").groupBy(F.col("k1").alias("x1"), F.col("k2").alias("x2"), "block").agg(
        F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    ends = nodes.filter(F.col("level") == WIDTH).select("x1", "x2", (F.col("block") + 1).alias("block"),
                                                       F.col("k1").alias("up1"), F.col("k2").alias("up2"))
    sums = materialize(own.join(ends, ["x1", "x2", "block"]), "trie-sums")
    deepest, step = sums.agg(F.max("block")).first()[0], 1
    while step < deepest:
        below = sums.filter(F.col("block") > step).groupBy(
            F.col("up1").alias("x1"), F.col("up2").alias("x2"), (F.col("block") - step).alias("block")).agg(
            F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"))
        above = sums.select(F.col("x1").alias("up1"), F.col("x2").alias("up2"), (F.col("block") + step).alias("block"),
                            F.col("up1").alias("next1"), F.col("up2").alias("next2"))
        sums = materialize(sums.join(below, ["x1", "x2", "block"], "left").join(
            above, ["up1", "up2", "block"], "left").select(
            "x1", "x2", "block", (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
            (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            F.col("next1").alias("up1"), F.col("next2").alias("up2")), "trie-sums")
        step *= 2
    return sums.select((F.col("block") * WIDTH).alias("depth"), "x1", "x2", F.col("saved").alias("later_saved"),
                       F.col("leaves").alias("later_leaves"))


def hash_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's texts, which arrive in order; one text is held at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *at, ids in batch[[*NODE, "ids"]].itertuples(index=False, name=None):
            if at != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def ending_members(blocks: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids, ascending, of the conversations that end at a node."""
    ends = blocks.filter(~F.col("more")).select(
        (F.col("block") * WIDTH + F.col("size")).alias("depth"), node_digest("a", "k1").alias("x1"),
        node_digest("b", "k2").alias("x2"), "conv_id", F.floor(F.col("conv_id") / ID_SLICE).alias("part"))
    texts = ends.groupBy(*NODE, "part").agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return texts.repartition(*NODE).sortWithinPartitions(*NODE, "part").mapInPandas(
        hash_in_order, "depth bigint, x1 bigint, x2 bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is named by its smallest member ``conv_id`` and its ``depth``; the root has depth
    0 and no parent.  Per node: ``parent_conv_id``, members ``n_convs``, ``n_children``,
    childless nodes ``n_leaves`` and ``saved_tokens`` in its subtree (code points that its
    members need not repeat) and ``ends_sha256`` of the members that end here.

    ``conversations`` may list further ids: those without turns are members of the root.
    Without any conversation the result is empty.  Null roles and texts count as empty,
    repeated rows as repeated turns, rows without ``conv_id`` not at all.
    """
    blocks = materialize(turn_blocks(turns, turns if conversations is None else conversations), "trie-paths")
    nodes = materialize(trie_nodes(blocks), "trie-nodes")
    summed = nodes
    if nodes.filter("block > 0").head(1):
        summed = nodes.join(later_blocks(nodes), NODE, "left").withColumns({
            name: F.col(name) + F.coalesce(f"later_{name}", F.lit(0)) for name in ("saved", "leaves")})
    # the shallowest row of each group is the node itself
    subtrees = roll_up(summed, "min(struct(depth, x1, x2, p1, p2, conv_id, n_convs)) AS node, "
                               "sum(leaves) AS n_leaves, sum(saved) AS saved_tokens").select(
        "node.*", "n_leaves", "saved_tokens")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x1").alias("p1"), F.col("x2").alias("p2"),
                           F.col("conv_id").alias("parent_conv_id"))
    children = nodes.filter("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("p1").alias("x1"), F.col("p2").alias("x2")).agg(
        F.count("*").alias("n_children"))
    return subtrees.join(parents, ["depth", "p1", "p2"], "left").join(children, NODE, "left").join(
        ending_members(blocks), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"))
