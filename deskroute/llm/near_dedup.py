"""Near-duplicate documents by order min-hash, verified by banded alignment.

A document is the sequence of its runs of five words (shingles), each labelled with how often it has
occurred before, so no label repeats. A sketch takes the LEAST smallest shingles under one random
order and hashes them in text order. Two documents share a sketch with a probability that falls with
both missing and moved text. SKETCHES sketches make a miss at the similarity sought very unlikely.

Documents with a common sketch are first compared with one of them, the likely original, so a large
family of copies costs one comparison each. Where a sketch still joins documents of several groups that
were not compared, such as those with a common passage, these documents are joined on their rarest
shingles, of which similar texts always share one. Each pair is aligned exactly within the band that the
similarity allows. Links between similar documents are joined to groups.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import cache
from math import ceil, floor

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.llm.components import components
from deskroute.llm.words import words_of
from deskroute.sources.tables import fresh_dir

SHINGLE = 5
SIMILARITY = 0.8
# At a similarity of 0.8 about half of all sketches agree; that none of 20 does has odds of one in a million.
SKETCHES, LEAST = 20, 3
KEPT_WORDS = 500_000
# Shingles are counted by this many bits of their hash, to put the rare ones first.
COUNT_BITS = 18
# Texts are sorted out by this many bits of their hash before they are moved.
NODE_BITS = 24
# The least lengths of classes of texts, each about a twentieth longer than the one before. Wider classes need fewer
# keys in all, but texts that share a common passage then meet in pairs.
LENGTHS = [1]
while LENGTHS[-1] < 1 << 31:
    LENGTHS.append(max(LENGTHS[-1] + 1, LENGTHS[-1] * 21 // 20))


class WordHashes(dict):
    """Hashes of words, kept for the words to come."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > KEPT_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


WORDS = WordHashes()


@cache
def odd_numbers(n: int) -> np.ndarray:
    """The first n of a fixed series of random odd numbers."""
    return np.random.default_rng(5).integers(0, 2**63, n, np.uint64) * np.uint64(2) + np.uint64(1)


def labelled_shingles(text: str | None) -> np.ndarray:
    """Hashes of the shingles of a text in order, each with its occurrence number, so all differ.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words = words_of(text)
    hashed = np.fromiter(map(WORDS.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    n = len(words) - size + 1 if words else 0
    shingles, odd = np.zeros(n, np.uint64), odd_numbers(SHINGLE)
    for k in range(size):
        shingles += hashed[k:k + n] * odd[k]
        shingles ^= shingles >> np.uint64(31)
    order = np.argsort(shingles, kind="stable")
    fresh = np.concatenate([[True], np.diff(shingles[order]) != 0])[:n]
    if not fresh.all():
        place = np.arange(n)
        number = place - np.maximum.accumulate(np.where(fresh, place, 0))
        shingles[order] += number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return shingles


def sketches(shingles: np.ndarray, count: int = SKETCHES, least: int = LEAST) -> np.ndarray:
    """The order min-hash sketches of a sequence of labelled shingles."""
    n, out, odd = len(shingles), [], odd_numbers(count + least)
    rows = max(1, 2_000_000 // max(n, 1))  # bounds the memory that a very long text takes
    for at in range(0, count, rows):
        weights = odd[least + at:least + min(at + rows, count), None]
        ranks = shingles[None, :] * weights
        ranks ^= ranks >> np.uint64(32)
        ranks *= weights
        lowest = np.argpartition(ranks, least - 1, axis=1)[:, :least] if n > least else np.tile(np.arange(n), (len(weights), 1))
        chosen = shingles[np.sort(lowest, axis=1)]
        mixed = np.arange(at, at + len(weights), dtype=np.uint64)
        for k in range(chosen.shape[1]):
            mixed = (mixed ^ chosen[:, k]) * odd[k]
            mixed ^= mixed >> np.uint64(29)
        out.append(mixed)
    return np.concatenate(out).view(np.int64)


def alignment_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that two sequences have in common in the same order, as a share of all their shingles.

    Below `least` the result is only known to be below it. With a similarity of s, at most the share
    (1 - s) / (1 + s) of all shingles is unmatched, and a match lies at most so far off the diagonal.
    """
    if not len(a) or not len(b) or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - least) / (1 + least) * (len(a) + len(b)) + 1e-9
    near = np.abs(at_a - at_b) <= band
    at_b = at_b[near][np.argsort(at_a[near])]
    if (np.diff(at_b) > 0).all():
        common = len(at_b)
    else:  # no label repeats, so the longest common subsequence is the longest rising one
        tails: list[int] = []
        for x in at_b.tolist():
            k = bisect_left(tails, x)
            tails[k:k + 1] = [x]
        common = len(tails)
    return common / (len(a) + len(b) - common)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows, written to the shared folder and read back, so that their size is known to what follows."""
    path = fresh_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def shared_sketches(texts: DataFrame) -> DataFrame:
    """The sketches that several texts have: sketch, node, length and weight, from rows of node and text.

    The length is in shingles. The weight of a text counts the texts behind all its sketches. The text
    that a family of copies was made from has the sketches that most of them kept, so it weighs most.
    """
    @F.pandas_udf("length int, sketches array<long>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        rows = [(len(s), sketches(s) if len(s) else None) for s in map(labelled_shingles, texts)]
        return pd.DataFrame(rows, columns=["length", "sketches"])

    found = texts.select("node", sketched("text").alias("s")).groupBy("node").agg(F.first("s").alias("s"))
    members = stored(found.select("node", "s.length", F.explode("s.sketches").alias("sketch")), "sketches")
    sizes = members.groupBy("sketch").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(sizes, "sketch"), "shared")
    return shared.join(shared.groupBy("node").agg(F.sum("size").alias("weight")), "node").drop("size")


def likely_among(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The texts whose node is among the nodes, and a few others, found without moving any text.

    Every task gets a table with a bit for each value that the first NODE_BITS bits of a node can have, so its
    size does not grow with the nodes.
    """
    slot = F.shiftrightunsigned("node", 64 - NODE_BITS)
    words = (nodes.select(F.shiftright(slot, 6).cast("int").alias("word"), slot.bitwiseAND(63).cast("int").alias("bit"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toPandas())
    table = np.zeros(1 << NODE_BITS - 6, np.int64)
    table[words["word"]] = words["bits"]
    shared_table = texts.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    @F.pandas_udf("boolean")
    def listed(column: pd.Series) -> pd.Series:
        slots = column.to_numpy(np.int64).view(np.uint64) >> np.uint64(64 - NODE_BITS)
        words = shared_table.value[slots >> np.uint64(6)]
        return pd.Series((words >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool))

    return texts.where(listed("node"))


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) of nodes whose texts are similar."""
    @F.pandas_udf("double")
    def aligned(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([alignment_similarity(labelled_shingles(a), labelled_shingles(b), similarity)
                          for a, b in zip(left, right, strict=True)], dtype=float)

    # Pairs are few bytes but much work, so they are dealt to all tasks.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = stored(pairs.repartition(tasks, "a", "b").distinct(), "pairs")
    left, right = (texts.join(pairs.select(F.col(x).alias("node")), "node", "left_semi")
                   .select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return stored(pairs.join(left, "a").join(right, "b").where(aligned("text_a", "text_b") >= similarity)
                  .select("a", "b"), "links")


def rare_shingle_keys(shingles: np.ndarray, counts: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two similar texts share one, and the side of each: 0 meets 0, and 1 meets 2.

    Two texts that must have c shingles in common share one of the first n - c + 1 of each, in any order
    that is the same for both. As c depends on both lengths, there are keys for every class of lengths
    that a similar text can have. With rare shingles first, a common passage is a key only of texts that
    it makes up enough of.
    """
    n = len(shingles)
    ordered = shingles[np.lexsort((shingles, counts[shingles >> np.uint64(64 - COUNT_BITS)]))]
    shortest, longest = ceil(similarity * n - 1e-9), floor(n / similarity + 1e-9)
    own, keys, sides = bisect_right(LENGTHS, n), [], []
    for other in range(bisect_right(LENGTHS, shortest), bisect_right(LENGTHS, longest) + 1):
        common = ceil(similarity / (1 + similarity) * (n + max(shortest, LENGTHS[other - 1])) - 1e-9)
        mixed = (ordered[:n - common + 1] ^ np.uint64(min(own, other) << 16 | max(own, other))) * odd_numbers(1)[0]
        keys.append(mixed ^ (mixed >> np.uint64(32)))
        sides.append(np.full(len(mixed), 0 if own == other else 1 if own < other else 2))
    return np.concatenate(keys).view(np.int64), np.concatenate(sides)


def grouped(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows with the group of their node; a node without links is a group of its own."""
    return rows.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")


def across_groups(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key stands in several groups."""
    several = rows.groupBy(key).agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    return rows.join(several.select(key), key)


def near_in_length(met: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of the nodes that met, without those whose lengths rule out that they are similar."""
    near = F.least("length", "other_length") >= similarity * F.greatest("length", "other_length")
    return met.where(near).select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))


def as_other(rows: DataFrame, key: str) -> DataFrame:
    """The rows with all columns but the key renamed, to meet rows of the same kind."""
    return rows.select(key, *[F.col(c).alias(f"other_{c}") for c in rows.columns if c != key])


def linked_by_rare_shingles(texts: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """The groups, joined by all links between the texts, which are rows of node and text."""
    def counted(frames):
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for frame in frames:
            for text in frame["text"]:
                np.add.at(total, labelled_shingles(text) >> np.uint64(64 - COUNT_BITS), 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"slot": used, "n": total[used]})

    slots = texts.select("text").mapInPandas(counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[slots["slot"]] = slots["n"]
    shared_counts = texts.sparkSession.sparkContext.broadcast(counts)

    @F.pandas_udf("length int, keys array<long>, sides array<int>")
    def keyed(column: pd.Series) -> pd.DataFrame:
        rows = [(len(s), *rare_shingle_keys(s, shared_counts.value, similarity)) for s in map(labelled_shingles, column)]
        return pd.DataFrame(rows, columns=["length", "keys", "sides"])

    found = grouped(texts, groups).select("node", "group", keyed("text").alias("k"))
    pairs_of = F.arrays_zip(F.col("k.keys").alias("key"), F.col("k.sides").alias("side"))
    members = stored(across_groups(found.select("node", "group", "k.length", F.inline(pairs_of)), "key"), "keys")
    # Most texts behind one key are of one family, which a comparison with one of them joins.
    leaders = (members.where("side < 2").groupBy("key")
               .agg(F.min(F.struct(F.xxhash64("node", "key").alias("order"), "side", "node", "length", "group")).alias("m"))
               .select("key", "m.side", "m.node", "m.length", "m.group"))
    met = members.join(as_other(leaders, "key"), "key").where("group != other_group and side = if(other_side = 0, 0, 2)")
    links = similar_pairs(near_in_length(met, similarity), texts, similarity)
    groups = components(links.union(groups))

    compared = leaders.select("key", "node")
    rest = stored(across_groups(grouped(members.drop("group").join(compared, ["key", "node"], "left_anti"), groups), "key"), "rest")
    # Groups meet before their members do, so that no pair within a group is formed.
    sets = rest.select("key", "side", "group").distinct()
    meeting = (sets.join(as_other(sets, "key"), "key")
               .where("side = 0 and other_side = 0 and group < other_group or side = 1 and other_side = 2 and group != other_group"))
    met = rest.join(meeting, ["key", "side", "group"]).join(as_other(rest, "key"), ["key", "other_side", "other_group"])
    links = similar_pairs(near_in_length(met, similarity), texts, similarity)
    return groups if links.isEmpty() else components(links.union(groups))


def similar_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Groups of different texts that are linked by similarity: node (`xxhash64(text)`) and component."""
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("node"), "text")
    shared = stored(shared_sketches(texts), "members")
    nodes = shared.select("node").distinct()
    kept = stored(likely_among(texts, nodes).join(nodes, "node").groupBy("node").agg(F.first("text").alias("text")), "texts")
    leaders = (shared.groupBy("sketch").agg(F.min(F.struct((-F.col("weight")).alias("order"), "node", "length")).alias("leader"))
               .select("sketch", "leader.node", "leader.length"))
    met = shared.join(as_other(leaders, "sketch"), "sketch").where("node != other_node")
    groups = components(similar_pairs(near_in_length(met, similarity), kept, similarity))

    # The leader has met all others behind its sketch; these have not met one another.
    others = shared.join(leaders.select("sketch", "node"), ["sketch", "node"], "left_anti")
    open_nodes = stored(across_groups(grouped(others, groups), "sketch").select("node").distinct(), "nodes")
    rest = stored(kept.join(open_nodes, "node", "left_semi"), "open")
    return groups if rest.isEmpty() else linked_by_rare_shingles(rest, groups, similarity)


def duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of `docs`: doc_id, group_id and node, the hash of the text.

    `group_id` is the smallest doc_id of the group. Equal texts are in one group without comparison.
    Null texts and texts without words are in no group: they have their own doc_id.
    """
    groups = similar_groups(docs, similarity)
    has_words = F.coalesce(F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"), F.lit(False))
    rows = docs.select("doc_id", F.when(has_words, F.xxhash64("text")).alias("node"))
    placed = rows.join(groups, "node", "left").select("doc_id", "node", F.coalesce("component", "node").alias("component"))
    least = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "component", "left").select("doc_id", F.coalesce("least", "doc_id").alias("group_id"), "node")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of `docs`, unchanged, of which one document of each group stays: that of the smallest id.

    Rows equal in id and text are one document and stay or go together.
    """
    groups = duplicate_groups(docs, similarity)
    dropped = groups.where("doc_id != group_id").select(F.col("doc_id").alias("dropped_id"), F.col("node").alias("dropped_text"))
    same = (docs["doc_id"] == dropped["dropped_id"]) & (F.xxhash64(docs["text"]) == dropped["dropped_text"])
    return docs.join(dropped, same, "left_anti")
