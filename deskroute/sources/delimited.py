"""Reading delimited-text exports (RFC 4180) under a declared schema.

Fields may hold commas, quotes and line breaks inside double quotes, with inner quotes doubled. An empty
unquoted field is null and a quoted empty field is the empty string. The header of every file is checked
against the declared column names before any row is read, so a reordered or renamed export fails instead
of binding columns by position. Records that do not fit are kept apart, with their text and the reason.

A file is read by many tasks, though a line break inside quotes does not end a record. A first pass counts
the quotes of each split of a file; whether a split starts inside quotes follows from the splits before
it. A second pass then puts the lines of each split together to records where they are read. Only the
records that cross from one split into another are moved.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskroute.sources.tables import scratch_root

# Functions for tasks are sent by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Where a record stands: its file, the start of the split that it begins in, and its number there.
POSITION = ["file", "split", "n"]
# A record longer than this many characters is taken for one with a quote that was never closed.
RECORD_CHARS = 1 << 26
# Stands for null while fields are parsed; no text holds it.
NULL_MARK = "\x00null\x00"
INTEGER = r"^[+-]?\d+$"


class HeaderMismatch(ValueError):
    """An export's header names differ from the declared columns or their order."""


def _splits(lines: DataFrame) -> DataFrame:
    """Per split of a file: its first line, and whether it starts inside quotes. One task reads a split, in order."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    return (lines.groupBy("file", "split").agg(F.first("value").alias("first"), F.sum(quotes).alias("quotes"))
            .select("file", "split", "first", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("quoted")))


def _check_headers(splits: DataFrame, path: str, names: list[str]) -> None:
    plain = F.regexp_replace("first", r'^\uFEFF|"|\r$', "")
    headers = splits.where("split = 0").select("file", F.split(plain, ",").alias("names"))
    if headers.isEmpty():
        raise HeaderMismatch(f"{path}: no header")
    wrong = headers.where(F.col("names") != F.array(*map(F.lit, names))).first()
    if wrong:
        raise HeaderMismatch(f"{wrong.file}: header {wrong.names} differs from declared columns {names}")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records in the lines of each split. The end of a record from an earlier split has n = 0, and a
    record that goes on in the next split is not `whole`."""
    place, n, quoted, lines, out = None, 0, False, [], []

    def finish(whole: bool) -> None:
        nonlocal lines
        if lines:
            out.append((*place, n, "\n".join(lines), whole and n > 0))
        lines = []

    for batch in batches:
        for value, *here, starts_quoted in zip(*(batch.column(c).to_pylist() for c in ("value", "file", "split", "quoted"))):
            if here != place:
                finish(False)
                if starts_quoted is None:
                    raise RuntimeError("the files were split in another way while they were read; run the import again")
                place, n, quoted = here, 0, starts_quoted
            n += not quoted
            lines.append(value)
            quoted ^= value.count('"') % 2 == 1
            if not quoted:
                finish(True)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 5, (
            pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_()))], names=[*POSITION, "line", "whole"])
        out.clear()
    finish(False)
    if out:
        yield pa.RecordBatch.from_pylist([dict(zip([*POSITION, "line", "whole"], row)) for row in out])


def _joined_across_splits(pieces: DataFrame) -> DataFrame:
    """Records put together from their pieces in neighbouring splits; there are at most two pieces a split."""
    begun = F.when(F.col("n") > 0, F.struct("split", "n"))
    so_far = Window.partitionBy("file").orderBy("split", "n").rowsBetween(Window.unboundedPreceding, 0)
    placed = pieces.withColumn("start", F.max(begun).over(so_far))
    size = F.sum(F.length("line")).over(Window.partitionBy("file", "start"))
    own = F.when(size > RECORD_CHARS, F.struct("split", "n")).otherwise(F.col("start"))
    return (placed.select("file", own.alias("start"), F.struct("split", "n", "line").alias("piece"), (size > RECORD_CHARS).alias("unclosed"))
            .groupBy("file", "start", "unclosed").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
            .select("file", "start.*", F.array_join("pieces.line", "\n").alias("line"), "unclosed"))


def _typed(field: T.StructField, text: Column) -> tuple[Column, Column]:
    """(value, whether the text is filled but no such value) of a field."""
    if isinstance(field.dataType, T.StringType):
        return text, F.lit(False)
    value = text.try_cast(field.dataType)
    fits = value.isNotNull()
    if isinstance(field.dataType, T.IntegralType):
        fits = fits & text.rlike(INTEGER)
    return F.when(fits, value), text.isNotNull() & ~fits


def read_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every record of the export at `path`, a file or a folder of files.

    Columns: file, split and n, which give the order of records; line, the record's text; the fields of
    `schema`; and reason and column_name, null where the record fits. Reasons are wrong_field_count,
    not_a_number (or whatever the column holds: `not_a_<type>`) and unclosed_quote. Blank lines are no records.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))
    scratch_root(spark)
    splits = _splits(lines).checkpoint()
    _check_headers(splits, path, schema.names)
    # One row for each split, which is a millionth of the data or less.
    marked = lines.join(F.broadcast(splits.select("file", "split", "quoted")), ["file", "split"], "left")
    found = marked.mapInArrow(_records, "file string, split bigint, n bigint, line string, whole boolean")
    whole = found.where("whole").select(*POSITION, "line", F.lit(False).alias("unclosed"))
    records = whole.unionByName(_joined_across_splits(found.where("not whole").drop("whole")))
    records = records.where("not (split = 0 and n = 1)").withColumn("line", F.regexp_replace("line", r"\r\z", "")).where("line != ''")

    texts = ", ".join(f"f{i} string" for i in range(len(schema)))
    fields = F.from_csv("line", f"{texts}, misfit string", {
        "quote": '"', "escape": '"', "multiLine": "true", "nullValue": NULL_MARK, "emptyValue": "",
        "columnNameOfCorruptRecord": "misfit"})
    parsed = records.withColumn("fields", fields)
    typed = [_typed(field, F.col(f"fields.f{i}")) for i, field in enumerate(schema)]
    misfit = F.coalesce(*[F.when(bad, F.lit(field.name)) for field, (_, bad) in zip(schema, typed)])
    kind = F.element_at(F.create_map(*[F.lit(x) for f in schema for x in (
        f.name, "not_a_number" if isinstance(f.dataType, T.NumericType) else f"not_a_{f.dataType.typeName()}")]), misfit)
    sound = F.col("fields.misfit").isNull() & ~F.col("unclosed")
    reason = F.when(F.col("unclosed"), "unclosed_quote").when(~sound, "wrong_field_count").otherwise(kind)
    return parsed.select(*POSITION, "line", *[value.alias(field.name) for field, (value, _) in zip(schema, typed)],
                         reason.alias("reason"), F.when(sound, misfit).alias("column_name"))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of the delimited export at `path` under `schema`.

    The quarantine holds the text of each record that does not fit (`line`), with the reason.
    """
    records = read_records(spark, path, schema)
    return (records.where("reason is null").select(*schema.names),
            records.where("reason is not null").select("line", "reason", "column_name"))


def write_delimited(df: DataFrame, path: str) -> None:
    """Write `df` as RFC 4180 text with a header: null as an empty field, the empty string as a
    quoted empty field, inner quotes doubled."""
    (df.write.option("header", "true").option("quote", '"').option("escape", '"')
     .option("nullValue", None).option("emptyValue", '""').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
