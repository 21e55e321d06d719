"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

A node stands for a sequence of first turns, and holds every conversation that begins with it.  What its whole subtree
amounts to follows from an Euler tour.  Every node has an arc that enters it and an arc that leaves it,
each arc knows the next one, and the tour lists them all.  The place of an arc in this linked list, and the sums over all arcs before
it, are found by list ranking: arcs that no two of which are neighbours are taken out in rounds, their values added to the arc
before, until the list is short; then they are put back in the opposite order.  The sums at the two arcs
of a node differ by the sum over its subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.graph import saved
from tallystream.operators.hot_keys import frequent_keys, join_unique
from tallystream.operators.ordered import running_aggregate
from tallystream.session import ship_package

STRETCH = 4096  # turns of one conversation that one task adds up
SHORT_LIST = 1 << 14  # arcs that one task ranks
ID_RANGE = 1 << 16  # conversation ids that one piece of text lists
ROOT = "0.0"
SUMS = ("steps", "leaves", "savings")


def number_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, role, text)``: the turns of each conversation, numbered from 1.

    They are ordered by ``turn`` (null first), then ``role`` and ``text``, so rows that repeat a turn are turns of
    their own.  A null role or text is empty.  Rows without a ``conv_id`` are left out.
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), empty("role"), empty("text"))
    numbered = running_aggregate(rows, ["conv_id"], ["turn", "role", "text"], "turn", out_col="depth", range_width=STRETCH)
    return numbered.select("conv_id", "depth", "role", "text")


def _paths(turns: DataFrame) -> DataFrame:
    """Each numbered turn with ``path``, which names the sequence of turns up to it, and ``parent``, the path before it.

    A path is made of two sums of 64-bit hashes of (depth, role, text), so it can be added up in stretches.
    """
    number = lambda *salt: F.xxhash64(*salt, "depth", "role", "text").cast("decimal(20,0)")
    turns = turns.select("conv_id", "depth", F.octet_length("text").cast("long").alias("bytes"), number().alias("a"), number(F.lit(1)).alias("b"),
                         F.floor((F.col("depth") - 1) / STRETCH).alias("stretch"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (turns.groupBy("conv_id", "stretch").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
              .select("conv_id", "stretch", F.sum("a").over(earlier).alias("before_a"), F.sum("b").over(earlier).alias("before_b")).where("stretch > 0"))
    inside = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    total = lambda x: F.sum(x).over(inside) + F.coalesce(F.col(f"before_{x}"), F.lit(0))
    summed = turns.join(before, ["conv_id", "stretch"], "left").withColumns({"sum_a": total("a"), "sum_b": total("b")})
    name = lambda a, b: F.concat_ws(".", a.cast("decimal(38,0)").cast("string"), b.cast("decimal(38,0)").cast("string"))
    return summed.select("conv_id", "depth", "bytes", name(F.col("sum_a"), F.col("sum_b")).alias("path"),
                         name(F.col("sum_a") - F.col("a"), F.col("sum_b") - F.col("b")).alias("parent"))


def _join_ids(batches: Iterable[pa.RecordBatch]):
    """SHA-256 of the pieces of each path, which come in order."""
    current, digest = None, None
    for batch in batches:
        done = []
        for path, piece in zip(batch.column("path").to_pylist(), batch.column("piece").to_pylist()):
            if path == current:
                digest.update(b",")
            else:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = path, hashlib.sha256()
            digest.update(piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["path", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["path", "ends_sha256"])


def _digest_ends(ends: DataFrame) -> DataFrame:
    """``(path, ends_sha256)``: digest of the ascending, comma-joined ids of the conversations that end at each path.

    Ids are joined in pieces by ranges of ids.  One task passes over the pieces of a path, as the digest demands, but holds only one.
    """
    pieces = ends.groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("piece"))
    ordered = pieces.repartition("path").sortWithinPartitions("path", "range")
    return ordered.select("path", "piece").mapInArrow(_join_ids, "path string, ends_sha256 string")


def _siblings(children: DataFrame) -> DataFrame:
    """``children(node, parent_node, conv_id)`` with the node before and after each among the children of its parent.

    The children of very large families are dealt into groups, each in its own order, and the groups are
    joined end to end.
    """
    groups = int(children.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    large = F.broadcast(frequent_keys(children, ["parent_node"]).withColumn("large", F.lit(True)))
    dealt = children.join(large, "parent_node", "left").withColumn("group", F.when(F.col("large"), F.pmod(F.hash("node"), F.lit(groups))).otherwise(0))
    order = Window.partitionBy("parent_node", "group").orderBy("conv_id")
    linked = dealt.withColumns({"before": F.lag("node").over(order), "after": F.lead("node").over(order)})
    ends = dealt.where("large").groupBy("parent_node", "group").agg(F.min_by("node", "conv_id").alias("first"), F.max_by("node", "conv_id").alias("last"))
    next_group = Window.partitionBy("parent_node").orderBy("group")
    seams = ends.select("parent_node", "group", F.lag("last").over(next_group).alias("seam_before"), F.lead("first").over(next_group).alias("seam_after"))
    # At most a thousand families have seams, one for each group.
    return (linked.join(F.broadcast(seams), ["parent_node", "group"], "left")
            .withColumns({"before": F.coalesce("before", "seam_before"), "after": F.coalesce("after", "seam_after")})
            .drop("group", "large", "seam_before", "seam_after"))


def _rank_short_list(table: pa.Table) -> pa.Table:
    """Sums over all arcs before each arc of a whole list, by walking it."""
    arcs = table.column("arc").to_numpy()
    order = np.argsort(arcs)
    following = table.column("next").fill_null(-1).to_numpy()[order]
    places = np.where(following < 0, -1, np.searchsorted(arcs[order], following)).tolist()
    at = int(np.flatnonzero(table.column("previous").is_null().to_numpy(zero_copy_only=False)[order])[0]) if places else -1
    walk = []
    while at >= 0:
        walk.append(at)
        at = places[at]
    walked = order[np.array(walk, dtype=np.int64)]
    columns = {"arc": arcs[walked]}
    for name in SUMS:
        values = table.column(name).to_numpy()[walked]
        columns[name] = np.cumsum(values) - values
    return pa.table(columns)


def rank_list(arcs: DataFrame) -> DataFrame:
    """``(arc, steps, leaves, savings)``: the sums of these columns over all arcs before each arc of a linked list.

    ``arcs(arc, previous, next, steps, leaves, savings)`` holds one list.  In each round an arc is taken out if its random number is below
    those of both neighbours: about a third of them, and never two neighbours.
    """
    number = lambda arc, turn: F.xxhash64(F.lit(turn), arc)
    taken = []
    while arcs.count() > SHORT_LIST:
        turn = len(taken)
        own, previous, following = (number(c, turn) for c in ("arc", "previous", "next"))
        leaves = F.col("previous").isNotNull() & F.col("next").isNotNull() & (own < previous) & (own < following)
        null = F.lit(None).cast("long")
        # An arc that leaves tells the one before it what it held, and both neighbours of each other.
        names = ["at", "previous", "next", *SUMS, "taken", "new_next", *(f"taken_{s}" for s in SUMS), "new_previous"]
        message = lambda *values: F.struct(*(F.coalesce(v, null).alias(n) if isinstance(v, Column) else F.col(v).alias(n) for v, n in zip(values, names)))
        stay = message("arc", "previous", "next", *SUMS, *[null] * 6)
        to_previous = message("previous", *[null] * 5, "arc", "next", *SUMS, null)
        to_next = message("next", *[null] * 10, "previous")
        sent = arcs.select(F.explode(F.when(leaves, F.array(to_previous, to_next)).otherwise(F.array(stay))).alias("m")).select("m.*")
        met = saved(sent.groupBy("at").agg(*(F.max(n).alias(n) for n in names[1:])))
        taken.append(met.where("taken is not null").select("taken", F.col("at").alias("arc"), *(F.col(s).alias(f"host_{s}") for s in SUMS)))
        arcs = met.select(F.col("at").alias("arc"), F.coalesce("new_previous", "previous").alias("previous"), F.coalesce("new_next", "next").alias("next"),
                          *((F.col(s) + F.coalesce(F.col(f"taken_{s}"), F.lit(0))).alias(s) for s in SUMS))
    ranks = arcs.groupBy().applyInArrow(_rank_short_list, "arc long, steps long, leaves long, savings long")
    for hosts in reversed(taken):
        back = hosts.join(ranks, "arc").select(F.col("taken").alias("arc"), *((F.col(s) + F.col(f"host_{s}")).alias(s) for s in SUMS))
        ranks = saved(ranks.union(back))
    return ranks


def _tour(tree: DataFrame) -> DataFrame:
    """The two arcs of every node; those of node n are 2 n and 2 n + 1."""
    enter, leave = (lambda c: F.col(c) * 2), (lambda c: F.col(c) * 2 + 1)
    zero = F.lit(0).cast("long")
    down = F.struct(enter("node").alias("arc"), F.coalesce(leave("before"), enter("parent_node")).alias("previous"),
                    F.coalesce(enter("first_child"), leave("node")).alias("next"), F.lit(1).cast("long").alias("steps"),
                    (F.col("n_children") == 0).cast("long").alias("leaves"), F.col("savings"))
    up = F.struct(leave("node").alias("arc"), F.coalesce(leave("last_child"), enter("node")).alias("previous"),
                  F.coalesce(enter("after"), leave("parent_node")).alias("next"), F.lit(1).cast("long").alias("steps"), zero.alias("leaves"), zero.alias("savings"))
    return tree.select(F.explode(F.array(down, up)).alias("arc")).select("arc.*")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of ``turns(conv_id, turn, role, text)``.

    Columns: ``conv_id`` (smallest conversation of the node; with ``depth`` it names the node), ``depth`` (turns from the root),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of the subtree), ``saved_bytes`` (what the subtree
    saves if each shared turn is kept once, in bytes of UTF-8), ``ends_sha256`` (digest of the ids that end at
    the node) and ``entered`` (place in the tour).  ``conversations(conv_id)`` may name conversations without turns, which end
    at the root.  Turns are ordered and cleaned as in ``number_turns``; without any conversation there are no nodes.
    """
    ship_package(turns.sparkSession)
    paths = saved(_paths(number_turns(turns)))
    last = paths.groupBy("conv_id").agg(F.max_by("path", "depth").alias("path"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(None).cast("string").alias("path"))
        last = last.union(named).groupBy("conv_id").agg(F.max("path").alias("path"))
    last = saved(last.select("conv_id", F.coalesce("path", F.lit(ROOT)).alias("path")))
    root = last.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("bytes"), F.lit(ROOT).alias("path"), F.lit(None).cast("string").alias("parent"))
    nodes = paths.unionByName(root).groupBy("depth", "path").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"), F.max("parent").alias("parent"))
    nodes = saved(nodes.join(_digest_ends(last), "path", "left").withColumn("node", F.monotonically_increasing_id()))

    parents = nodes.select(F.col("path").alias("parent"), F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id"))
    placed = saved(join_unique(nodes.select("node", "conv_id", "parent"), parents, ["parent"]))
    families = placed.where("parent_node is not null").groupBy("parent_node").agg(F.count("*").alias("n_children"))
    linked = saved(_siblings(placed.where("parent_node is not null").select("node", "parent_node", "conv_id", "parent_conv_id")))
    first = linked.where("before is null").select(F.col("parent_node").alias("node"), F.col("node").alias("first_child"))
    final = linked.where("after is null").select(F.col("parent_node").alias("node"), F.col("node").alias("last_child"))
    tree = (nodes.drop("path", "parent").join(linked.drop("conv_id"), "node", "left").join(first, "node", "left").join(final, "node", "left")
            .join(families.withColumnRenamed("parent_node", "node"), "node", "left")
            .withColumns({"n_children": F.coalesce("n_children", F.lit(0)), "savings": (F.col("n_convs") - 1) * F.col("bytes")}))
    tree = saved(tree)

    # What was added up between the two arcs of a node belongs to its subtree.
    ranks = rank_list(saved(_tour(tree)))
    between = lambda name: F.sum(F.when(F.col("arc") % 2 == 1, F.col(name)).otherwise(-F.col(name)))
    subtrees = ranks.groupBy(F.floor(F.col("arc") / 2).alias("node")).agg(
        between("leaves").alias("n_leaves"), between("savings").alias("saved_bytes"), F.min("steps").alias("entered"))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return tree.join(subtrees, "node").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
                                              F.coalesce("ends_sha256", nothing).alias("ends_sha256"), "entered")
