"""The trie of shared conversation beginnings: which turns many conversations start with, and what is
saved when each shared turn is processed once.

A node stands for one sequence of first turns; the root stands for no turns. Its key is a sum of one
128-bit hash per (position, role, text), so keys are running sums, and the key of a node's parent is
its own key without its last turn. A node is also named by its smallest member and its depth, since
no two nodes share both.

Totals over subtrees are rolled up by bands of depths. A node adds its values only to its ancestors in
its own band, at most BAND of them. The tops of the bands form a trie that is BAND times less deep,
which is rolled up in the same way; the finished total of each top is then added to the nodes above
it in the next band up. So a trie of depth D takes about log(D) rounds however it is shaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskroute.llm.conversations import digest_runs, number_turns
from deskroute.operators.sequence import numeric_buckets, prefix_aggregates
from deskroute.sources.tables import scratch_root

# Depths per band.
BAND = 8
# Turns per bucket in the running sums of hashes.
STEP_BUCKET = 1 << 12
# A node with more than this share of all nodes as children is looked up by broadcast; there are fewer than 1,000.
HOT_SHARE = 1000
# Conversation ids per piece of text when the members that end at a node are listed.
ID_BUCKET = 1 << 16

KEY = ["ka", "kb"]
PARENT = ["pa", "pb"]
LANES = 4
LANE = 1 << 32


def _lanes(*values: Column) -> list[Column]:
    """A 128-bit hash as four numbers of 32 bits, so that sums of them stay within a long."""
    first, second = F.xxhash64(*values), F.xxhash64(F.lit(1), *reversed(values))
    return [part.alias(f"lane{i}") for i, part in enumerate(
        [f(h) for h in (first, second) for f in (lambda h: h.bitwiseAND(LANE - 1), lambda h: F.shiftrightunsigned(h, 32))])]


def _key(sums: list[Column], names: list[str]) -> list[Column]:
    """Two longs from the four sums, each taken modulo 2**32."""
    low = [s.bitwiseAND(LANE - 1) for s in sums]
    return [F.shiftleft(low[2 * i], 32).bitwiseOR(low[2 * i + 1]).alias(n) for i, n in enumerate(names)]


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, from 0: the keys of its node and of the node's parent."""
    hashed = number_turns(turns).select(
        "conv_id", F.col("position").alias("depth"), F.octet_length("text").cast("long").alias("n_bytes"),
        *_lanes(F.col("position"), F.col("role"), F.col("text")))
    summed = prefix_aggregates(hashed, [(f"sum{i}", f"lane{i}", "sum", True) for i in range(LANES)], order=["depth"],
                               buckets=[numeric_buckets("depth", STEP_BUCKET)], partition=["conv_id"])
    sums = [F.col(f"sum{i}") for i in range(LANES)]
    before = [F.col(f"sum{i}") - F.col(f"lane{i}") for i in range(LANES)]
    none = [F.lit(0).cast("long").alias(n) for n in ("depth", "n_bytes", *KEY)]
    top = conversations.select("conv_id", *none, *[F.lit(None).cast("long").alias(n) for n in PARENT])
    return summed.select("conv_id", "depth", "n_bytes", *_key(sums, KEY), *_key(before, PARENT)).unionByName(top)


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _rolled_up(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Totals of `leaves` and `saved` over the subtree of each node.

    `paths` has conv_id, depth and key along every conversation; `nodes` has one row per key with the
    conv_id and depth that name it, and its own values.
    """
    band = F.floor(F.col("depth") / BAND).cast("long")
    bands = paths.groupBy("conv_id", band.alias("band")).agg(F.collect_list(F.struct("depth", *KEY)).alias("above"))
    named = nodes.withColumn("band", band)
    above = F.explode(F.filter("above", lambda a: a["depth"] <= F.col("depth"))).alias("a")
    within = _sums(named.join(bands, ["conv_id", "band"]).select("leaves", "saved", above).select("a.*", "leaves", "saved"))
    if nodes.where(F.col("depth") >= BAND).isEmpty():
        return within
    within = within.checkpoint()
    on_top = F.col("depth") % BAND == 0
    tops = nodes.where(on_top).select("conv_id", band.alias("depth"), *KEY)
    finished = _rolled_up(paths.where(on_top).select("conv_id", band.alias("depth"), *KEY),
                          tops.join(within, KEY).checkpoint())
    hanging = tops.where("depth > 0").join(finished, KEY).select(
        "conv_id", (F.col("depth") - 1).alias("band"), "leaves", "saved")
    passed_on = hanging.join(bands, ["conv_id", "band"]).select("leaves", "saved", F.explode("above").alias("a"))
    return _sums(within.unionByName(passed_on.select("a.ka", "a.kb", "leaves", "saved")))


def _with_parent(nodes: DataFrame) -> DataFrame:
    """Nodes with parent_conv_id, the name of their parent. The few parents of very many nodes are sent to
    the nodes, so that their children need not meet in one task."""
    share = nodes.count() // HOT_SHARE
    parents = nodes.select(F.col("ka").alias("pa"), F.col("kb").alias("pb"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    hot = parents.where(F.col("n_children") > share).drop("n_children")
    few = parents.where(F.col("n_children").between(1, share)).drop("n_children")
    found = nodes.join(F.broadcast(hot), PARENT, "left")
    done = F.col("parent_conv_id").isNotNull() | F.col("pa").isNull()
    return found.where(done).unionByName(found.where(~done).drop("parent_conv_id").join(few, PARENT))


def _endings(paths: DataFrame) -> DataFrame:
    """Per node where conversations end, the digest of their ids in ascending order, joined by commas."""
    last = paths.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    pieces = (paths.join(last, ["conv_id", "depth"])
              .groupBy(*KEY, numeric_buckets("conv_id", ID_BUCKET).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    sorted_pieces = pieces.repartition(*KEY).sortWithinPartitions(*KEY, "piece")
    return digest_runs(sorted_pieces, KEY, "ids", between=",").select(*KEY, F.col("sha256").alias("ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in `turns` (conv_id, turn, role, text).

    Columns: conv_id (the smallest member) and depth, which name the node; parent_conv_id (null for the
    root); n_convs, the conversations that start so; n_children; n_leaves, the childless nodes in its
    subtree; saved_bytes, the bytes of text in its subtree that need not be processed again; and
    ends_sha256, a digest of the ids of conversations that end there (of no text, if none do).

    Turns are taken by turn (null first), then role and text; a null role or text is empty, equal rows
    stay separate turns, and rows without conv_id are left out. `conversations` may name conversations
    that have no turns: they are members of the root alone. No conversation at all gives no row. Other
    columns are ignored. Texts of any length are only hashed.
    """
    scratch_root(turns.sparkSession)
    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")))
    paths = _paths(turns, ids.where("conv_id is not null").distinct()).checkpoint()
    grouped = paths.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.max("n_bytes").alias("n_bytes"), *[F.max(p).alias(p) for p in PARENT])
    children = grouped.where("pa is not null").groupBy(*PARENT).agg(F.count("*").alias("n_children"))
    children = children.withColumnsRenamed(dict(zip(PARENT, KEY)))
    nodes = grouped.join(children, KEY, "left").fillna(0, ["n_children"]).checkpoint()
    own = nodes.select(*KEY, "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"))
    totals = _rolled_up(paths.select("conv_id", "depth", *KEY), own)
    return (_with_parent(nodes).join(totals, KEY).join(_endings(paths), KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
                    F.col("saved").alias("saved_bytes"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
