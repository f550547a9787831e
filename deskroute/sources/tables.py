"""Reading tables under their declared schemas, and scratch space for jobs that write.

Tables are Parquet files or folders named after the table under one root folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskroute.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it under another type."""


def table_path(root: str, name: str) -> str:
    """Path of table `name` under `root`: `name.parquet`, a file or a folder."""
    return os.path.join(root, f"{name}.parquet")


def check_schema(df: DataFrame, schema: T.StructType, name: str = "input") -> DataFrame:
    """Select the declared columns in declared order; fail on a missing or mistyped column.

    Extra columns are ignored. Integer widths may grow (an INT id stored as BIGINT passes) but a
    column never narrows or changes kind.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
            continue
        got = have[field.name]
        if got != field.dataType and not _widens(got, field.dataType):
            problems.append(f"column {field.name} is {got.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _widens(got: T.DataType, want: T.DataType) -> bool:
    order = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]
    kinds = [type(got), type(want)]
    if all(k in order for k in kinds):
        return order.index(kinds[0]) <= order.index(kinds[1])
    return isinstance(got, T.TimestampNTZType) and isinstance(want, T.TimestampType)


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None,
               optional: tuple[str, ...] = ()) -> DataFrame:
    """Read table `name` from `root` and check it against its declared schema.

    Columns listed in `optional` may be absent; they are then left out of the result so that a
    later default can fill them.
    """
    schema = TABLES[name] if schema is None else schema
    df = spark.read.parquet(table_path(root, name))
    present = set(df.columns)
    kept = T.StructType([f for f in schema.fields if f.name in present or f.name not in optional])
    return check_schema(df, kept, name)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables: the session's checkpoint folder.

    On a local master with no checkpoint folder set, a fresh temporary folder is made and set.
    On a cluster the folder must be configured (`spark.checkpoint.dir`), since executors on other
    machines cannot see a local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="deskroute-")
    sc.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the scratch root, for one run's outputs."""
    return os.path.join(scratch_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows, written once under the scratch root and read back, for results that several steps use."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_together(out: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write several tables by one job to the folder `out`, in place of what is there, and return them as stored.

    They form one dataset partitioned by table name, so a run that fails publishes none of them. Columns of
    the same name must have the same type. `out` must not be a folder that the tables are read from.
    """
    rows = None
    for name, df in tables.items():
        named = df.withColumn("table", F.lit(name))
        rows = named if rows is None else rows.unionByName(named, allowMissingColumns=True)
    rows.write.mode("overwrite").partitionBy("table").parquet(out)
    return {name: read_together(df.sparkSession, out, name, df.schema) for name, df in tables.items()}


def read_together(spark: SparkSession, out: str, name: str, schema: T.StructType) -> DataFrame:
    """One of the tables that `write_together` wrote to `out`."""
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("table", T.StringType())])).parquet(out)
    return stored.where(F.col("table") == name).drop("table")
