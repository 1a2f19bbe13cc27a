"""A trie of conversation beginnings, with totals for every subtree.

A node is a distinct sequence of first turns. Its name is the XOR of hashes of
its (position, role, text) triples, so it comes from running totals and never
needs a whole conversation in memory. Subtree totals are rolled up in bands of
``BAND`` levels: a node adds its values only to the ancestors in its own band,
then the finished totals of the band roots travel up. The roots form a trie a
``BAND``-th as deep, which is rolled up the same way, so a depth of d takes
about log(d) rounds and no node is copied more than ``BAND`` times in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkboard.llm.tables import saved

BAND = 8
PART_TURNS = 4096
TOTALS = ("n_leaves", "saved_tokens")


def with_earlier(rows: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """``rows`` with each total over the earlier parts of the conversation (before_*) and over all of it (all_*)."""
    parts = rows.groupBy("conv_id", "part").agg(*[t.alias(n) for n, t in totals.items()])
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    summed = {n: F.bit_xor if n.startswith("name") else F.sum for n in totals}
    parts = parts.select(F.col("conv_id").alias("of"), F.col("part").alias("in"),
                         *[F.coalesce(f(n).over(earlier), F.lit(0)).alias(f"before_{n}") for n, f in summed.items()],
                         *[f(n).over(whole).alias(f"all_{n}") for n, f in summed.items()])
    return rows.join(parts, F.col("conv_id").eqNullSafe(F.col("of")) & F.col("part").eqNullSafe(F.col("in"))).drop("of", "in")


def numbered(turns: DataFrame) -> DataFrame:
    """conv_id, position (from 1), n_turns, role and text of every turn with a conv_id.

    Turns are in order of ``turn`` (null first), then role and text. Null roles
    and texts become empty; repeated rows are turns of their own. Long
    conversations are numbered in parts of ``PART_TURNS`` turn numbers.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.expr(f"turn div {PART_TURNS}").alias("part"))
    inside = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text"))
    rows = with_earlier(rows.withColumn("inside", inside), {"n": F.count("*")})
    return rows.select("conv_id", (F.col("before_n") + F.col("inside")).alias("position"),
                       F.col("all_n").alias("n_turns"), "role", "text")


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id, position, node, size (UTF-8 bytes of the turn's text) and whether the conversation ends there.

    Each conversation starts at the textless root, position 0.
    """
    names = [F.xxhash64("position", "role", "text"), F.xxhash64("text", "role", "position")]
    rows = numbered(turns).select("conv_id", "position", "n_turns", F.octet_length("text").cast("long").alias("size"),
                                  *[n.alias(f"name{i}") for i, n in enumerate(names)],
                                  F.expr(f"(position - 1) div {PART_TURNS}").alias("part"))
    sofar = Window.partitionBy("conv_id", "part").orderBy("position")
    rows = with_earlier(rows, {f"name{i}": F.bit_xor(f"name{i}") for i in range(2)})
    node = F.struct(*[F.bit_xor(f"name{i}").over(sofar).bitwiseXOR(F.col(f"before_name{i}")).alias(f"name{i}") for i in range(2)])
    steps = rows.select("conv_id", "position", node.alias("node"), "size", (F.col("position") == F.col("n_turns")).alias("ends"))
    ids = conversations.select("conv_id").where("conv_id is not null").distinct()
    with_turns = steps.where("position = 1").select("conv_id", F.lit(False).alias("ends"))
    roots = ids.join(with_turns, "conv_id", "full").select(
        "conv_id", F.lit(0).cast("long").alias("position"), F.struct(F.lit(0).cast("long").alias("name0"), F.lit(0).cast("long").alias("name1")).alias("node"),
        F.lit(0).cast("long").alias("size"), F.coalesce("ends", F.lit(True)).alias("ends"))
    return steps.unionByName(roots)


def with_ancestors(steps: DataFrame, step: int) -> DataFrame:
    """The steps at multiples of ``step``, with the nodes above them (``above``) up to the next band root."""
    level = steps.where(F.col("position") % step == 0).withColumn("top", F.lit(False))
    level = level.withColumn("band", F.expr(f"(position - 1) div {step * BAND}"))
    tops = level.where(F.col("position") % (step * BAND) == 0).withColumn("top", F.lit(True))
    tops = tops.withColumn("band", F.expr(f"position div {step * BAND}"))
    over = Window.partitionBy("conv_id", "band").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    root = F.col("position") == 0
    nodes = level.where(~root).unionByName(tops).withColumn("above", F.collect_list("node").over(over))
    return nodes.where(~F.col("top") | root).drop("top", "band")


def spread(nodes: DataFrame, targets: Column, values: tuple[str, ...]) -> DataFrame:
    """The values added up over the nodes that they are meant for."""
    return nodes.select(F.explode(targets).alias("node"), *values).groupBy("node").agg(*[F.sum(v).alias(v) for v in values])


def subtree_totals(nodes: DataFrame, steps: DataFrame, deepest: int, step: int = 1) -> DataFrame:
    """The sums of TOTALS over each node's subtree; ``nodes`` has node, position, above and the values of one node each."""
    inside = spread(nodes, F.concat(F.array("node"), F.col("above")), TOTALS)
    if deepest <= step * BAND:
        return inside
    inside = saved(inside, "trie")
    own = [(F.col(f"i.{v}") - F.col(f"n.{v}")).alias(v) for v in TOTALS]
    roots = nodes.where(F.col("position") % (step * BAND) == 0).alias("n").join(inside.alias("i"), "node")
    above = with_ancestors(steps, step * BAND).groupBy("node").agg(F.first("above").alias("above"))
    below = roots.select("node", "n.position", *own).join(above, "node")
    below = subtree_totals(saved(below, "trie"), steps, deepest, step * BAND)
    reached = nodes.where(F.col("position") % (step * BAND) == 0).select("node", "above").join(below, "node")
    return inside.unionByName(spread(reached, F.col("above"), TOTALS)).groupBy("node").agg(*[F.sum(v).alias(v) for v in TOTALS])


def turn_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations, and where each of them ends in it.

    The first table has a row per node: node, conv_id (its smallest member),
    depth, parent_conv_id (null for the root), n_convs (members), n_children,
    n_leaves (childless nodes in its subtree) and saved_tokens (over its subtree,
    the bytes of each node's last text times the members that repeat it). The
    second has node and conv_id. ``conversations`` adds ids without turns; rows
    with a null conv_id are left out, and without conversations both are empty.
    """
    steps = saved(paths(turns, turns if conversations is None else conversations), "trie")
    deepest = steps.agg(F.max("position")).first()[0] or 0
    nodes = with_ancestors(steps, 1).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("position").alias("position"), F.count("*").alias("n_convs"),
        F.min("ends").cast("long").alias("n_leaves"), ((F.count("*") - 1) * F.first("size")).alias("saved_tokens"),
        F.first("above").alias("above"))
    nodes = saved(nodes, "trie")
    parent = F.get("above", F.size("above") - 1).alias("parent")
    children = nodes.select(parent).where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children"))
    about = saved(nodes.select(F.col("node").alias("parent"), "conv_id").join(children, "parent"), "trie")
    totals = subtree_totals(nodes.select("node", "position", "above", *TOTALS), steps, deepest)
    parents = about.select("parent", F.col("conv_id").alias("parent_conv_id"))
    trie = (nodes.select("node", "conv_id", F.col("position").alias("depth"), "n_convs", parent)
            .join(parents, "parent", "left").join(totals, "node")
            .join(about.select(F.col("parent").alias("node"), "n_children"), "node", "left"))
    return (trie.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), *TOTALS),
            steps.where("ends").select("node", "conv_id"))
