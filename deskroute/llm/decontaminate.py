"""Benchmark decontamination: find, and remove, training text that repeats test items.

The windows of 13 consecutive words of all test items are a hash set that every task receives.
Each document's words are scanned once: windows whose words all occur in the benchmark are hashed,
looked up, and verified word by word. Nothing is shuffled.

The benchmark is sent in blocks of a bounded number of words, so its size limits neither the driver
nor a task; one scan column is added per block and carries the findings of the blocks before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskroute.llm.words import FOLD, words_of

WINDOW = 13
BLOCK_WORDS = 2_000_000
# A document is contaminated when at least one word in CONTAMINATED_ONE_IN is a hit.
CONTAMINATED_ONE_IN = 20

HITS = "n_words long, n_hit long, spans array<struct<start: int, end: int>>, items array<string>"


class WindowIndex:
    """The windows of a block of test items, for looking up windows of documents."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        self.windows: dict[bytes, set[str | None]] = {}
        for item_id, words in items:
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int64)
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                self.windows.setdefault(ids[i:i + size].tobytes(), set()).add(item_id)
        self.weights = np.random.default_rng(0).integers(1, 2**62, window) * 2 + 1
        sizes: dict[int, list[np.ndarray]] = {}
        for key in self.windows:
            ids = np.frombuffer(key, np.int64)
            sizes.setdefault(len(ids), []).append(ids)
        self.hashes = {n: np.unique(np.stack(rows) @ self.weights[:n]) for n, rows in sizes.items()}

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str | None]]:
        """Which words lie in an occurrence of a window, and the items that these windows are from."""
        hit, items = np.zeros(len(words), bool), set()
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        for size, hashes in self.hashes.items():
            if size > len(words):
                continue
            starts = np.flatnonzero(unknown[size:] == unknown[:-size])
            hashed = np.zeros(len(starts), np.int64)
            for k in range(size):
                hashed += ids[starts + k] * self.weights[k]
            at = np.minimum(np.searchsorted(hashes, hashed), len(hashes) - 1)
            for i in starts[hashes[at] == hashed]:
                if (found := self.windows.get(ids[i:i + size].tobytes())) is not None:
                    hit[i:i + size] = True
                    items |= found
        return hit, items


def spans_of(hit: np.ndarray) -> list[tuple[int, int]]:
    """Runs of true values as (start, end), the end exclusive."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def benchmark_blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """Items as (id, words), in blocks that end once they hold `block_words` words."""
    block, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((item_id, words := words_of(text)))
        size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    yield block


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   block_words: int = BLOCK_WORDS) -> Column:
    """Column over `docs.text`: words, hit words, hit word spans and the ids of the items found.

    An item with fewer words than a window is one window; an item without words is none. Null and
    empty texts have no words and no hits. Items that share an id count as one; an item with a null
    id marks words but is not listed. `items` is sorted as text.
    """
    spark, hits = docs.sparkSession, None
    for block in benchmark_blocks(benchmark, block_words):
        index = spark.sparkContext.broadcast(WindowIndex(block, window))
        hits = _scan(index)(F.col("text"), F.lit(None).cast(f"struct<{_fields(HITS)}>") if hits is None else hits)
    return hits


def _fields(ddl: str) -> str:
    return ddl.replace(" long", ": long").replace(" array", ": array")


def _scan(index) -> Callable[..., Column]:
    @F.pandas_udf(HITS)
    def scan(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, spans, items in zip(texts, earlier["spans"], earlier["items"], strict=True):
            words = words_of(text)
            hit, found = index.value.find(words)
            for span in spans if spans is not None else ():
                hit[span["start"]:span["end"]] = True
            found = (found | set(items if items is not None else ())) - {None}
            rows.append((len(words), int(hit.sum()), [{"start": a, "end": b} for a, b in spans_of(hit)], sorted(found)))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "spans", "items"])

    return scan


def is_contaminated(hits: Column) -> Column:
    """At least one word in twenty of the document repeats the benchmark."""
    return (hits["n_hit"] > 0) & (CONTAMINATED_ONE_IN * hits["n_hit"] >= hits["n_words"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per row of `docs`: doc_id, n_words, n_hit, spans, items, contaminated."""
    hits = docs.select("doc_id", benchmark_hits(docs, benchmark, window, block_words).alias("hits"))
    return hits.select("doc_id", "hits.*", is_contaminated(F.col("hits")).alias("contaminated"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                        block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows of `docs` that are not contaminated, unchanged, with all their columns."""
    return docs.where(~is_contaminated(benchmark_hits(docs, benchmark, window, block_words)))


def without_words(text: str, cuts: list[tuple[int, int]]) -> str:
    """The text without the runs of words given as (start, end), ordered; what stands between words stays."""
    raw = text.encode("utf-8", "surrogatepass")
    words = spans_of(np.frombuffer(raw.translate(FOLD), np.uint8) != 0x20)
    keep, at = [], 0
    for start, end in cuts:
        keep.append(raw[at:words[start][0]])
        at = words[end - 1][1]
    return (b"".join(keep) + raw[at:]).decode("utf-8", "surrogatepass")


def remove_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                 block_words: int = BLOCK_WORDS) -> DataFrame:
    """All rows of `docs`, with every hit span cut out of the text, whatever its share of the document."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without_words(t, [(c["start"], c["end"]) for c in cuts]) if t and len(cuts) else t
                          for t, cuts in zip(texts, spans, strict=True)], dtype=object)

    hits = benchmark_hits(docs, benchmark, window, block_words)
    return docs.withColumn("text", cut(F.col("text"), hits["spans"]))
