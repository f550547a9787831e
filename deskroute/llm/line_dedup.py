"""Line deduplication by winnowing: delete runs of lines that repeat earlier text.

Lines also end after sentences, so that a passage is found wherever it was pasted. From each line on,
the shortest run of LEAST_WORDS words or more is hashed. Among every WINDOW neighbouring hashes the
smallest is a fingerprint. Where fewer hashes than that lie within SURE_WORDS words, as in long lines,
the smallest of those few is one. Two texts that share lines of SURE_WORDS words or more, or lines with
WINDOW hashes, therefore share a fingerprint, while far fewer rows than lines are compared.

Every fingerprint is joined with its first place in the corpus. From there the match is extended line
by line in both directions, as far as the next fingerprint can be. Where matches touch they form one
run, which is deleted. So every such repeat is found, but for fewer than LEAST_WORDS words that can be
left at its end; nothing shorter than LEAST_WORDS words is ever deleted.

Only hashes are exchanged. A passage that very many documents share is reduced to its first place
before rows meet, and never forms pairs of documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskroute.sources.tables import fresh_dir

LEAST_WORDS = 16
WINDOW = 3
# Lines that repeat so many words always have a fingerprint, however few lines they are.
SURE_WORDS = 50
# Neighbouring lines are compared by hashes of this many bits, three to a number.
LANE_BITS = 21

FINGERPRINTS = "run array<long>, first array<int>, lines array<int>, before array<long>, after array<long>"


def line_spans(text: str) -> list[tuple[int, int]]:
    """Character spans of the lines that are not blank, cut at line breaks and after sentences."""
    spans, at = [], 0
    for line in text.replace(". ", ".\n").replace("! ", "!\n").replace("? ", "?\n").split("\n"):
        if line and not line.isspace():
            spans.append((at, at + len(line)))
        at += len(line) + 1
    return spans


def fingerprints(texts: list[str], least_words: int = LEAST_WORDS) -> list[tuple[np.ndarray, ...]]:
    """For each text its fingerprints: run hash, first line, number of lines, and the lines around."""
    hashes, words, sizes = [], [], []
    for text in texts:
        lines = [line for line in text.replace(". ", ".\n").replace("! ", "!\n").replace("? ", "?\n").split("\n")
                 if line and not line.isspace()]
        hashes += map(xxhash.xxh3_64_intdigest, lines)
        words += [line.count(" ") + 1 for line in lines]
        sizes.append(len(lines))
    line = np.array(hashes, np.uint64)
    total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    edges = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    text_end = np.repeat(edges[1:], sizes)  # of each line's text

    # The run from each line on, hashed by a polynomial whose prefix sums are shifted to its start.
    first = np.arange(len(line))
    last = np.searchsorted(total, total[:-1] + least_words)  # the line after the run
    whole = last <= text_end
    base = np.uint64(0x9E3779B97F4A7C15)
    powers = np.concatenate([[np.uint64(1)], np.full(len(line), base)]).cumprod(dtype=np.uint64)
    prefix = np.concatenate([[np.uint64(0)], np.cumsum(line * powers[:-1], dtype=np.uint64)])
    end = np.where(whole, last, first)
    back = np.concatenate([[np.uint64(1)], np.full(len(line), np.uint64(pow(int(base), -1, 1 << 64)))]).cumprod(dtype=np.uint64)
    run = (prefix[end] - prefix[first]) * back[first]
    run = (run ^ (run >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)

    # Window minima; the runs of a text lie at its front, and a short text has one window. A window ends
    # with the line that completes SURE_WORDS words, so it depends on no line beyond them.
    run = np.where(whole, run, np.iinfo(np.uint64).max)
    chosen = np.zeros(len(line), bool)
    runs_end = np.repeat(edges[:-1] + np.add.reduceat(np.append(whole, False), edges[:-1]) if len(line) else edges[:-1],
                         sizes)
    sure = np.searchsorted(total, total[:-1] + max(SURE_WORDS, least_words))
    window_end = np.minimum(np.searchsorted(last, np.minimum(sure, text_end), "right"), np.minimum(first + WINDOW, runs_end))
    starts = np.flatnonzero(whole & ((sure <= text_end) | (first + WINDOW <= runs_end) | (first == np.repeat(edges[:-1], sizes))))
    if len(starts):
        near = np.minimum(starts[:, None] + np.arange(WINDOW), window_end[starts][:, None] - 1)
        chosen[near[np.arange(len(starts)), run[near].argmin(1)]] = True

    # Up to three lines on either side, nearest first; 0 beyond the text.
    lane = np.append((line >> np.uint64(64 - LANE_BITS)) | np.uint64(1), np.uint64(0)).astype(np.int64)
    at = np.flatnonzero(chosen)
    before, after = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    text_start = np.repeat(edges[:-1], sizes)[at]
    for k in range(3):
        left, right = at - 1 - k, last[at] + k
        before |= lane[np.where(left >= text_start, left, len(line))] << (LANE_BITS * k)
        after |= lane[np.where(right < text_end[at], right, len(line))] << (LANE_BITS * k)
    columns = (run[at].view(np.int64), (at - text_start).astype(np.int32), (last[at] - at).astype(np.int32), before, after)
    cuts = np.searchsorted(at, edges[1:-1])
    return list(zip(*(np.split(c, cuts) for c in columns), strict=True)) if texts else []


def _same_lines(mine: Column, other: Column) -> Column:
    """How many of the packed lines agree, from the nearest on."""
    differ = mine.bitwiseXOR(other)
    same = F.lit(0)
    for k in range(3):
        mask = (1 << LANE_BITS * (k + 1)) - 1
        newest = F.shiftright(mine, LANE_BITS * k).bitwiseAND((1 << LANE_BITS) - 1)
        same = same + F.when((differ.bitwiseAND(F.lit(mask)) == 0) & (newest != 0), 1).otherwise(0)
    return same


def text_key(doc_id: Column, text: Column) -> Column:
    """Identifies a document even where ids are null or repeated; rows equal in both are one document."""
    return F.xxhash64(doc_id, text)


def repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Runs of lines that repeat an earlier run: doc, doc_id, first_line, end_line, source_id.

    Earlier means a smaller doc_id, or further up in the same document. Lines are numbered from 0
    without blank ones; runs of one document may overlap. `source_id` is the document with the first
    such run. Null, empty and short texts have none.
    """
    @F.pandas_udf(FINGERPRINTS)
    def found(texts: pd.Series) -> pd.DataFrame:
        out, batch, size = [], [], 0
        for text in texts:
            batch.append(text or "")
            size += len(batch[-1])
            if size > 4_000_000:
                out += fingerprints(batch, least_words)
                batch, size = [], 0
        return pd.DataFrame(out + fingerprints(batch, least_words), columns=["run", "first", "lines", "before", "after"])

    spark, names = docs.sparkSession, ("run", "first", "lines", "before", "after")
    path = fresh_dir(spark, "fingerprints")
    (docs.select("doc_id", text_key(F.col("doc_id"), F.col("text")).alias("doc"), found("text").alias("f"))
     .select("doc_id", "doc", F.inline(F.arrays_zip(*[F.col(f"f.{c}").alias(c) for c in names])))
     .write.parquet(path))
    places = spark.read.parquet(path)

    place = F.xxhash64("doc", "first")
    repeated = (places.groupBy("run").agg(F.min(place).alias("a"), F.max(place).alias("b"))
                .where("a != b").select("run"))
    # Written out, so that the rows of a very common run need not stay together for what follows.
    matched = places.join(repeated, "run").checkpoint()
    first = (matched.groupBy("run").agg(F.min(F.struct("doc_id", "first", "doc", "before", "after")).alias("source")))
    later = matched.join(first, "run").where((F.col("doc") != F.col("source.doc")) | (F.col("first") != F.col("source.first")))
    return later.select("doc", "doc_id",
                        (F.col("first") - _same_lines(F.col("before"), F.col("source.before"))).alias("first_line"),
                        (F.col("first") + F.col("lines") + _same_lines(F.col("after"), F.col("source.after"))).alias("end_line"),
                        F.col("source.doc_id").alias("source_id"))


def merged_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per document with repeats: doc, doc_id, runs (array of first_line, end_line), sources.

    The runs are ordered and do not touch.
    """
    runs = repeated_runs(docs, least_words)
    run = F.struct("first_line", "end_line")
    per_doc = runs.groupBy("doc", "doc_id").agg(F.array_sort(F.collect_set(run)).alias("runs"),
                                                F.array_sort(F.collect_set("source_id")).alias("sources"))

    @F.pandas_udf("array<struct<first_line: int, end_line: int>>")
    def merge(all_runs: pd.Series) -> pd.Series:
        out = []
        for found in all_runs:
            joined: list[list[int]] = []
            for x in found:
                if joined and x["first_line"] <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], x["end_line"])
                else:
                    joined.append([x["first_line"], x["end_line"]])
            out.append([{"first_line": a, "end_line": b} for a, b in joined])
        return pd.Series(out, dtype=object)

    return per_doc.withColumn("runs", merge("runs"))


def cut_lines(text: str, runs: list[tuple[int, int]]) -> str:
    """The text without runs of lines, each taken out with the white space after it."""
    spans = line_spans(text)
    keep, at = [], 0
    for first, end in runs:
        keep.append(text[at:spans[first][0]])
        at = spans[end][0] if end < len(spans) else len(text)
    return ("".join(keep) + text[at:]).rstrip() if runs else text


def dedup_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """All rows of `docs` with their columns; later repeats are cut out of `text`.

    A document that only repeats others keeps its row with an empty text.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, all_runs: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or runs is None else cut_lines(t, [(r["first_line"], r["end_line"]) for r in runs])
                          for t, runs in zip(texts, all_runs, strict=True)], dtype=object)

    runs = merged_runs(docs, least_words).select(F.col("doc").alias("cut_doc"), F.col("runs").alias("cut_runs"))
    joined = docs.join(runs, text_key(docs["doc_id"], docs["text"]) == runs["cut_doc"], "left")
    return joined.select(*[cut(docs["text"], runs["cut_runs"]).alias("text") if c == "text" else docs[c] for c in docs.columns])
