"""Find faults in the structure of conversations, and repair it with the fewest changes.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn; an
empty one is sound too. A turn is at fault when its text is blank, when its role and text stood earlier
in the conversation, or when its text does not end a sentence; the first of these counts. A repair is
spelled as one letter per change, in order:

    K  keep the turn                                        costs 0
    R  give it the role that is due, user or assistant      costs 3
    D  delete it; blank and repeated turns must go          costs 4
    I  insert an empty turn of the role that is due         costs 3

A turn that stays without ending a sentence costs 3 more. Among the cheapest repairs the one whose
letters come first in the alphabet is taken.

Every turn is one symbol for its role and fault, so conversations are short words over twelve symbols, and
the same runs of symbols return in most of them. Re-Pair gives the most frequent pairs of symbols names
of their own, again and again. Each symbol has a table of the cheapest way from any state of the turn
order to any other; the table of a named pair is the min-plus product of its two parts, worked out once
and used in every conversation that holds the pair. Next to each cost stands the rope of its letters, which
points into the ropes of the parts. Naming pairs saves work only: results do not depend on it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.llm.conversations import digest_runs, in_order, number_turns, packed, plain_turns
from deskroute.sources.tables import scratch_root

KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 3, 4, 3, 3
ROLES = {"s": "system", "u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}

# One symbol per role (system, user, assistant, any other) and fault: none, unfinished, or to be deleted.
SOUND_SYMBOLS, UNFINISHED_SYMBOLS, DELETED_SYMBOLS = "suax", "SUAX", "1234"
# Pairs are named in rounds of one job each; characters for private use stand for them.
ROUNDS, NAMES_PER_ROUND, FIRST_NAME = 8, 32, 0xE000
# Turns per piece when the symbols of a conversation are put together.
PIECE = 1 << 12
BLANKS = " \t\n\x0b\f\r"

# States of the turn order: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ENDINGS = {START: (0, ""), ASSISTANT: (0, ""), USER: (INSERT, "I"), SYSTEM: (2 * INSERT, "II")}

Table = dict  # (from state, to state) -> (cost, rope); a rope is a string or a pair of ropes


def due(state: int) -> str:
    """The initial of the role that must follow, apart from an opening system turn."""
    return "a" if state == USER else "u"


def spelled(rope) -> str:
    """The letters of a rope."""
    parts, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            left += part[::-1]
    return "".join(parts)


def _cheaper(table: Table, way: tuple, cost: int, rope) -> None:
    """Take a way into the table if it is cheaper, or as cheap and earlier in the alphabet. Of two equally
    dear ways none is the beginning of the other, so the choice stands whatever follows."""
    known = table.get(way)
    if known is None or cost < known[0] or cost == known[0] and spelled(rope) < spelled(known[1]):
        table[way] = (cost, rope)


def turn_table(symbol: str) -> Table:
    """The cheapest ways past one turn, with up to two turns inserted before it."""
    table: Table = {}
    role = "suax"[(SOUND_SYMBOLS + UNFINISHED_SYMBOLS + DELETED_SYMBOLS).index(symbol) % 4]
    extra = UNFINISHED if symbol in UNFINISHED_SYMBOLS else 0
    for start in STATES:
        state = start
        for n in range(3):
            cost, letters = n * INSERT, "I" * n
            _cheaper(table, (start, state), cost + DELETE, letters + "D")
            if symbol not in DELETED_SYMBOLS:
                if role == due(state) or (role, state) == ("s", START):
                    _cheaper(table, (start, AFTER[role]), cost + KEEP + extra, letters + "K")
                _cheaper(table, (start, AFTER[due(state)]), cost + REROLE + extra, letters + "R")
            state = AFTER[due(state)]
    return table


def joined(first: Table, second: Table) -> Table:
    """The min-plus product: the cheapest ways past the turns of both tables."""
    table: Table = {}
    for (a, b), (cost, rope) in first.items():
        for c in STATES:
            if (b, c) in second:
                more, rest = second[b, c]
                _cheaper(table, (a, c), cost + more, (rope, rest))
    return table


def renamed(symbols: str, rules: list[tuple[str, str]]) -> str:
    """Symbols with every named pair replaced by its name, in the order in which pairs were named."""
    for pair, name in rules:
        symbols = symbols.replace(pair, name)
    return symbols


class Repairer:
    """The cheapest repair of a conversation given by its symbols; tables are built once and shared."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.rules = rules
        self.tables = {s: turn_table(s) for s in SOUND_SYMBOLS + UNFINISHED_SYMBOLS + DELETED_SYMBOLS}
        for (first, second), name in rules:
            self.tables[name] = joined(self.tables[first], self.tables[second])

    def repair(self, symbols: str) -> tuple[int, str]:
        """(cost, letters). Tables are joined in pairs, so that ropes of long conversations stay shallow."""
        tables = [self.tables[s] for s in renamed(symbols, self.rules)]
        while len(tables) > 1:
            rest = tables[len(tables) // 2 * 2:]
            tables = [joined(a, b) for a, b in zip(tables[::2], tables[1::2])] + rest
        if not tables:
            return 0, ""
        ways: Table = {}
        for state, (cost, letters) in ENDINGS.items():
            if (START, state) in tables[0]:
                past, rope = tables[0][START, state]
                _cheaper(ways, (), past + cost, (rope, letters))
        return ways[()][0], spelled(ways[()][1])


def frequent_pairs(pieces: DataFrame) -> list[tuple[str, str]]:
    """Names for frequent pairs of symbols, by Re-Pair over all rows of `pieces` (symbols, n).

    Each round counts all adjacent pairs and names the most frequent ones that have no symbol in common;
    it ends when no pair stands twice. Only the top pairs come to the driver.
    """
    rules: list[tuple[str, str]] = []
    for _ in range(ROUNDS):
        known = list(rules)

        def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            pairs = Counter()
            for frame in frames:
                for symbols, n in zip(frame["symbols"], frame["n"]):
                    short = renamed(symbols, known)
                    for i in range(len(short) - 1):
                        pairs[short[i:i + 2]] += n
            yield pd.DataFrame(list(pairs.items()), columns=["pair", "n"])

        top = (pieces.mapInPandas(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
               .where("n > 1").orderBy(F.desc("n"), "pair").limit(4 * NAMES_PER_ROUND).collect())
        used: set[str] = set()
        for row in top:
            if not used & set(row.pair) and len(rules) < len(known) + NAMES_PER_ROUND:
                used |= set(row.pair)
                rules.append((row.pair, chr(FIRST_NAME + len(rules))))
        if len(rules) == len(known):
            break
    return rules


def turn_faults(conversations: DataFrame) -> DataFrame:
    """Every turn's place and fault, without its text: conv_id, position, turn, role (its initial), fault."""
    text = F.rtrim(F.col("text"), F.lit(BLANKS))
    turns = number_turns(conversations).select(
        "conv_id", "position", "turn", F.substring("role", 1, 1).alias("role"),
        (text == "").alias("blank"), (~F.substring(text, -1, 1).isin(*".!?")).alias("unfinished"),
        F.xxhash64("role", "text").alias("h1"), F.xxhash64("text", "role", F.lit(1)).alias("h2"))
    first = turns.groupBy("conv_id", "h1", "h2").agg(F.min("position").alias("position"))
    seen = turns.join(first.select("conv_id", "position", F.lit(True).alias("first")), ["conv_id", "position"], "left")
    return seen.select("conv_id", "position", "turn", "role", F.when(F.col("blank"), "blank").when(
        F.col("first").isNull(), "duplicate").when(F.col("unfinished"), "truncated").alias("fault"))


def _symbols(faults: DataFrame) -> DataFrame:
    """The symbols of every run of PIECE turns: conv_id, piece, symbols."""
    def of(symbols: str):
        return F.translate(F.when(F.col("role").isin(*ROLES), F.col("role")).otherwise("x"), SOUND_SYMBOLS, symbols)

    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), of(DELETED_SYMBOLS))
              .when(F.col("fault") == "truncated", of(UNFINISHED_SYMBOLS)).otherwise(of(SOUND_SYMBOLS)))
    return (faults.groupBy("conv_id", F.floor((F.col("position") - 1) / PIECE).alias("piece"))
            .agg(F.sort_array(F.collect_list(F.struct("position", symbol.alias("symbol")))).alias("turns"))
            .select("conv_id", "piece", F.array_join("turns.symbol", "").alias("symbols")))


def plan_repairs(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation of `conversations` (conv_id, turn, role, text): its faults and its repair.

    Columns: conv_id; gaps, the numbers missing between its smallest and largest turn; blank, duplicate and
    truncated turns; illegal, neighbouring turns whose roles cannot follow each other; cost and audit, the
    price and letters of the repair.

    Turns are taken by turn (null first), then role and text; a null role or text is empty; equal rows
    count as repeats; rows without conv_id are left out. `ids` may name conversations without turns, which
    need no repair. An empty table gives no rows. Other columns are ignored.
    """
    scratch_root(conversations.sparkSession)
    faults = turn_faults(conversations).checkpoint()
    pieces = _symbols(faults).checkpoint()
    rules = frequent_pairs(pieces.groupBy("symbols").agg(F.count("*").alias("n")))

    @F.pandas_udf("cost bigint, audit string, illegal bigint")
    def repaired(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        repairer = Repairer(rules)
        plain = str.maketrans(UNFINISHED_SYMBOLS + DELETED_SYMBOLS, SOUND_SYMBOLS * 2)

        @lru_cache(1 << 14)
        def row(symbols: str) -> tuple:
            roles = symbols.translate(plain)
            return *repairer.repair(symbols), sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))

        for column in columns:
            yield pd.DataFrame([row(s) for s in column], columns=["cost", "audit", "illegal"])

    whole = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", "symbols"))).alias("p"))
    repairs = whole.select("conv_id", repaired(F.array_join("p.symbols", "")).alias("r")).select("conv_id", "r.*")
    kinds = [F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")]
    counted = faults.groupBy("conv_id").agg(*kinds, F.min("turn").alias("low"), F.max("turn").alias("high"))
    numbers = faults.where("turn is not null").groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        F.count("*").alias("numbers"))
    report = counted.join(numbers, "conv_id", "left").join(repairs, "conv_id")
    if ids is not None:
        report = ids.where("conv_id is not null").select("conv_id").distinct().join(report, "conv_id", "left")
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("numbers"), F.lit(0)).alias("gaps")
    return report.select("conv_id", gaps, "blank", "duplicate", "truncated", "illegal", "cost", "audit").fillna(
        0, ["blank", "duplicate", "truncated", "illegal", "cost"]).fillna("", ["audit"])


def apply_repairs(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, position, role, text), each conversation's in order in one partition.

    Every conversation's repair is put before its turns, which then pass in order; none is held whole.
    """
    plans = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                           F.lit("").alias("text"), "audit")
    turns = plain_turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    stream = in_order(plans.unionByName(turns).withColumn("is_turn", F.col("audit").isNull()), "is_turn", "turn", "role", "text")
    schema = "conv_id bigint, position bigint, role string, text string"

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, letters, state, position, out = None, iter(()), START, 0, []

        def put(initial: str, role: str, text: str) -> None:
            nonlocal state, position
            state, position = AFTER[initial], position + 1
            out.append((conversation, position, role, text))

        def insert() -> str | None:
            """Put the turns that are inserted here, and return the letter of the next given turn."""
            for letter in letters:
                if letter != "I":
                    return letter
                put(due(state), ROLES[due(state)], "")
            return None

        for batch in batches:
            for conv_id, role, text, audit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit"))):
                if audit is not None:
                    insert()
                    conversation, letters, state, position = conv_id, iter(audit), START, 0
                    continue
                letter = insert()
                if letter == "K":
                    put(role[0], role, text)
                elif letter == "R":
                    put(due(state), ROLES[due(state)], text)
            yield packed(out, schema)
            out.clear()
        insert()
        yield packed(out, schema)

    return stream.select("conv_id", "role", "text", "audit").mapInArrow(apply, schema)


def repair_digests(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """`plan_repairs` with repaired_sha256, a digest of the repaired conversation as lines of role:text."""
    repairs = plan_repairs(conversations, ids).checkpoint()
    lines = apply_repairs(conversations, repairs).withColumn("line", F.concat_ws(":", "role", "text"))
    digests = digest_runs(lines, ["conv_id"], "line", between="\n").select("conv_id", F.col("sha256").alias("repaired_sha256"))
    return repairs.join(digests, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
