"""A tree of the turns that conversations start with.

Conversations that begin with the same turns share a path from the root, so a model need not read a shared beginning again.
Each conversation is cut into blocks of a few turns, and a block's digest covers all turns up to its end. Conversations are
grouped by these digests first. Only where different blocks follow the same beginning are their turns compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.session import stored

ROOT = ""
#: Ids of conversations that end at a node are joined in ranges of so many first.
ID_RANGE = 1 << 16


def _key(beginning: Column, turns: Column) -> Column:
    """The digest of some turns after a beginning that has a digest itself."""
    return F.md5(F.concat(beginning, F.array_join(F.transform(turns, lambda t: t["digest"]), "")))


def conversation_blocks(turns: DataFrame, conversations: DataFrame | None, block_turns: int) -> DataFrame:
    """(conv_id, blocks): each conversation's blocks in order, each with the digest ``before`` it, its own and its turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
                    F.octet_length(text).cast("long").alias("size"))
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", turn.alias("turn"))
    if conversations is not None:  # those without turns, too
        rows = rows.unionByName(conversations.where(F.col("conv_id").isNotNull()).select("conv_id"), allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    block = "struct<before:string,digest:string,turns:array<struct<turn:bigint,digest:string,size:bigint>>>"

    def add(done: Column, at: Column) -> Column:
        before = F.coalesce(F.try_element_at(done, F.lit(-1))["digest"], F.lit(ROOT))
        own = F.slice(F.col("turns"), at, F.lit(block_turns))
        return F.concat(done, F.array(F.struct(before.alias("before"), _key(before, own).alias("digest"), own.alias("turns")).cast(block)))

    starts = F.when(F.size("turns") > 0, F.sequence(F.lit(1), F.size("turns"), F.lit(block_turns))).otherwise(F.array().cast("array<int>"))
    return whole.select("conv_id", F.aggregate(starts, F.array().cast(f"array<{block}>"), add).alias("blocks"))


def tree_nodes(paths: DataFrame, block_turns: int) -> DataFrame:
    """All nodes below the root, with the conversations through each and those that end there.

    ``block`` is the digest before the node's block, ``above`` has the same for the blocks 1, 2, 4 ... further up, and ``within`` lists
    the block's nodes from its first turn to this one.
    """
    steps = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda step: step <= F.col("index"))
    above = F.transform(steps, lambda step: F.get("blocks", F.col("index") - step)["before"])
    rows = paths.select("blocks", "conv_id", F.posexplode("blocks").alias("index", "block"))
    rows = rows.select("conv_id", "index", "block.*", above.alias("above"), (F.col("index") == F.size("blocks") - 1).alias("last"))
    blocks = rows.groupBy("before", "digest").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.count_if("last").alias("ends"),
        *(F.any_value(c).alias(c) for c in ("turns", "index", "above")))
    blocks = stored(blocks, "conversation-blocks")
    forks = stored(blocks.groupBy("before").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("before"), "conversation-forks")

    def turn_nodes(some: DataFrame) -> DataFrame:
        keys = F.transform(F.sequence(F.lit(1), F.size("turns")), lambda n: _key(F.col("before"), F.slice(F.col("turns"), F.lit(1), n)))
        found = some.withColumn("keys", keys).select("*", F.posexplode("turns").alias("at", "turn"))
        return found.select(
            F.get("keys", "at").alias("key"), F.when(F.col("at") == 0, F.col("before")).otherwise(F.get("keys", F.col("at") - 1)).alias("parent"),
            (F.col("index") * block_turns + F.col("at") + 1).cast("long").alias("depth"), F.col("before").alias("block"), "above",
            F.slice("keys", F.lit(1), F.col("at") + 1).alias("within"), F.col("turn.size").alias("size"), "n_convs", "conv_id",
            F.when(F.col("at") == F.size("turns") - 1, F.col("ends")).otherwise(0).alias("ends"))

    same = ["parent", "depth", "block", "above", "within", "size"]
    forked = turn_nodes(blocks.join(forks, "before", "left_semi")).groupBy("key").agg(
        *(F.any_value(c).alias(c) for c in same), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("ends").alias("ends"))
    return turn_nodes(blocks.join(forks, "before", "left_anti")).unionByName(forked)


def block_totals(nodes: DataFrame) -> DataFrame:
    """(block, leaves_below, saved_below, children): sums over all nodes after a beginning, and how many directly follow it.

    Each round adds what the blocks twice as far below have found, so the number of rounds is the logarithm of the longest path.
    """
    totals = stored(nodes.groupBy("block").agg(
        F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved"), F.count_if(F.size("within") == 1).alias("children"),
        F.any_value("above").alias("above")), "block-totals")
    for step in range(totals.agg(F.max(F.size("above"))).first()[0] or 0):
        below = totals.where(F.size("above") > step).groupBy(F.get("above", F.lit(step)).alias("block")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        totals = stored(totals.join(below, "block", "left").select(
            "block", (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"), "children", "above"), "block-totals")
    return totals.select("block", F.col("leaves").alias("leaves_below"), F.col("saved").alias("saved_below"), "children")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 4) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has conv_id (an integer), turn, role and text; ``conversations`` may list further conv_ids, so that
    those without turns count. Columns: conv_id (the smallest through the node), depth, parent_conv_id (that of the node above, NULL
    for the root), n_convs, n_children, n_leaves (nodes without children from here down), saved_tokens (UTF-8 bytes of texts that need
    not be read again, from here down) and ends (ids of the conversations that end here, ascending, comma-joined; NULL if none).

    Turns follow their number, NULL first; those with the same number follow their digest. A NULL role or text is
    empty, and turns without a conv_id are left out. One conversation's digests, and one node's ``ends``, must fit in a task.
    """
    paths = stored(conversation_blocks(turns, conversations, block_turns), "conversation-paths")
    nodes = tree_nodes(paths, block_turns).withColumns({
        "leaf": (F.col("ends") == F.col("n_convs")).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("size")})
    nodes = stored(nodes, "conversation-nodes")
    totals = block_totals(nodes)

    # What is found below a block's last turn counts for it and for the turns before it in the block.
    target, zero = F.col("target"), F.lit(0)
    below = nodes.select("key", "parent", "within", "leaf", "saved").join(totals.withColumnRenamed("block", "key"), "key", "left")
    sums = below.select("*", F.explode("within").alias("target")).groupBy("target").agg(
        F.sum(F.col("leaf") + F.coalesce("leaves_below", zero)).alias("n_leaves"), F.sum(F.col("saved") + F.coalesce("saved_below", zero)).alias("saved_tokens"),
        F.sum(F.when(target == F.col("parent"), 1).when(target == F.col("key"), F.coalesce("children", zero)).otherwise(0)).alias("n_children"))
    everyone = paths.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    root = everyone.join(totals.where(F.col("block") == ROOT), F.lit(True), "left").select(
        F.lit(ROOT).alias("key"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"), "n_convs", "conv_id",
        F.coalesce("leaves_below", F.lit(1)).alias("n_leaves"), F.coalesce("saved_below", zero).alias("saved_tokens"), F.coalesce("children", zero).alias("n_children"))
    rows = nodes.select("key", "parent", "depth", "n_convs", "conv_id").join(sums.withColumnRenamed("target", "key"), "key").unionByName(root)
    rows = stored(rows, "conversation-tree")

    last = F.coalesce(F.try_element_at("blocks", F.lit(-1))["digest"], F.lit(ROOT))
    ranges = paths.groupBy(last.alias("key"), F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ends = ranges.groupBy("key").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("range", "ids"))), lambda r: r["ids"]), ",").alias("ends"))
    parents = rows.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return rows.join(parents, "parent", "left").join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends")
