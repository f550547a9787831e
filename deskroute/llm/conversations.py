"""Helpers for tables of chat turns: conv_id, turn, role, text.

A conversation may be far larger than a task's memory, so turns are numbered in buckets and texts are
read in order as a stream; nothing here holds a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.operators.sequence import numeric_buckets, running_count

# Turn numbers per bucket when the turns of a conversation are numbered.
TURN_BUCKET = 1 << 12


def plain_turns(conversations: DataFrame) -> DataFrame:
    """The four columns of turns; a null role or text is empty, and rows of no conversation are left out."""
    return conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])


def number_turns(conversations: DataFrame) -> DataFrame:
    """Plain turns with `position` 1, 2, ... in their conversation, by turn (null first), role and text."""
    return running_count(plain_turns(conversations), "position", order=["turn", "role", "text"],
                         buckets=[numeric_buckets("turn", TURN_BUCKET)], partition=["conv_id"])


def in_order(turns: DataFrame, *order: str) -> DataFrame:
    """Turns with each conversation's rows in one partition, one after another and sorted by `order`."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def digest_runs(rows: DataFrame, keys: list[str], piece: str, between: str = "") -> DataFrame:
    """SHA-256 of the pieces of each run of rows with equal keys, as `keys`, n_chars and sha256.

    Rows of one key must follow each other within a partition. Pieces are hashed as they pass, so a run
    may be longer than memory. `between` stands between two pieces; it does not count in n_chars.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, length, done = None, None, 0, []
        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in keys]
            for key, text in zip(zip(*columns), batch.column(piece).to_pylist()):
                if key == current:
                    state.update(between.encode())
                else:
                    if state is not None:
                        done.append((*current, length, state.hexdigest()))
                    current, state, length = key, hashlib.sha256(), 0
                state.update(text.encode("utf-8", "surrogatepass"))
                length += len(text)
            yield packed(done, schema)
            done = []
        if state is not None:
            yield packed([(*current, length, state.hexdigest())], schema)

    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    schema = ", ".join([*(f"{k} {types[k]}" for k in keys), "n_chars bigint", "sha256 string"])
    return rows.select(*keys, piece).mapInArrow(digest, schema)


ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}


def packed(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Row tuples as an Arrow batch under a schema of plain types such as 'conv_id bigint, role string'."""
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, ARROW[t]) for c, (_, t) in zip(columns, fields)],
                                      names=[n for n, _ in fields])
