"""Language identification by prediction by partial matching.

For each language, a tree of byte contexts of up to ORDER bytes counts which byte followed. A byte is
predicted from its longest known context; the context's escape probability passes what it has not
seen on to the next shorter one, down to all 256 bytes alike. The counts are frozen after training,
so the code length of a byte depends only on the bytes just before it. The trees are therefore
compiled into one table, and a text's exact code length under every language is a sum of look-ups.
The language with the shortest code wins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 3
# Labelled documents per language that the trees are built from, about; chosen by a hash of the id.
TRAINING_DOCS = 2_000
# Contexts seen less often than this are left out of a tree; a shorter context then predicts.
LEAST_CONTEXT = 4
UNDETERMINED = "und"
RAW_BITS = 8.0
# Contexts whose tables are worked out at once.
BLOCK = 2_048

PREDICTION = "lang string, score double, bits_per_byte double"


class ContextTrees:
    """Frozen context trees of several languages, compiled for look-up.

    A state is a context that some language knows. `cost[state, byte, language]` holds bits; `find`
    gives the state of the last ORDER bytes, which are first mapped to the classes of bytes seen.
    """

    def __init__(self, grams: pd.DataFrame, order: int = ORDER, least: int = LEAST_CONTEXT):
        """`grams`: columns lang, gram (ORDER + 1 bytes as an integer, oldest first) and n."""
        self.order, self.languages = order, sorted(grams["lang"].unique())
        seen = np.unique((grams["gram"].to_numpy(np.int64)[:, None] >> (8 * np.arange(order + 1))) & 255)
        self.classes = np.zeros(256, np.int64)  # class 0: bytes never seen in training
        self.classes[seen] = np.arange(1, len(seen) + 1)
        self.width = len(seen) + 1
        gram = grams["gram"].to_numpy(np.int64)
        digits = [self.classes[(gram >> (8 * k)) & 255] for k in range(order + 1)]  # the newest byte first
        language = np.searchsorted(self.languages, grams["lang"].to_numpy(str))
        weight = grams["n"].to_numpy(np.float64)

        self.bytes_in = np.ones(self.width)  # how many bytes a class stands for
        self.bytes_in[0] = 257 - self.width
        levels = []
        for length in range(order + 1):
            context = sum((digits[k + 1] * self.width**k for k in range(length)), np.zeros(len(gram), np.int64))
            levels.append(self._known(context, language, weight, least if length else 1))
        self.cost = np.empty((1 + sum(len(known) for known, _, _ in levels), self.width, len(self.languages)), np.float32)
        self.cost[0] = RAW_BITS
        parents, states = np.zeros(1, np.int64), 1  # the state of each context of the length before
        for length, (known, rows, edges) in enumerate(levels):
            above = parents[known % self.width**max(length - 1, 0)] if length else parents
            for start in range(0, len(known), BLOCK):
                end = min(start + BLOCK, len(known))
                counts = np.zeros((end - start, len(self.languages), self.width))
                part = rows[edges[start]:edges[end]]
                place = np.repeat(np.arange(end - start), np.diff(edges[start:end + 1]))
                np.add.at(counts, (place, language[part], digits[0][part]), weight[part])
                lower = np.exp2(-self.cost[above[start:end]].transpose(0, 2, 1).astype(np.float64))
                blended = self._blend(counts, lower, least if length else 1)
                self.cost[states + start:states + end] = -np.log2(blended).transpose(0, 2, 1)
            # Contexts that no language knows stay with the state of their shorter context.
            parents = np.tile(parents, self.width) if length else parents.copy()
            parents[known] = states + np.arange(len(known))
            states += len(known)
        self.state = parents.astype(np.int32)
        self.cost = self.cost.reshape(-1, len(self.languages))

    def _known(self, context: np.ndarray, language: np.ndarray, weight: np.ndarray,
               least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The contexts that some language has seen often enough, and the grams of each.

        Those of the k-th context are rows[edges[k]:edges[k + 1]].
        """
        found, at = np.unique(context, return_inverse=True)
        total = np.bincount(at * len(self.languages) + language, weight, len(found) * len(self.languages))
        enough = total.reshape(len(found), -1).max(1) >= least
        rows = np.flatnonzero(enough[at])
        rows = rows[np.argsort(at[rows], kind="stable")]
        sizes = np.bincount(at[rows], minlength=len(found))[enough]
        return found[enough], rows, np.concatenate([[0], np.cumsum(sizes)])

    def _blend(self, counts: np.ndarray, lower: np.ndarray, least: int) -> np.ndarray:
        """Probabilities of a context: seen bytes by count, the escape share spread over the others.

        As many escapes as different bytes are added to the counts.
        """
        total = counts.sum(2, keepdims=True)
        seen = counts > 0
        different = seen.sum(2, keepdims=True)
        unseen = np.where(seen, 0, lower)
        left = (unseen * self.bytes_in).sum(2, keepdims=True)
        escape = different / np.maximum(total + different, 1)
        blended = np.where(seen, counts / np.maximum(total + different, 1), escape * unseen / np.maximum(left, 1e-300))
        return np.where(total >= least, blended, lower)

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each non-empty text under each language, as (text, language)."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        gap = b" " * self.order  # each text starts as if after blanks
        symbols = self.classes[np.frombuffer(gap + gap.join(texts), np.uint8)]
        context = np.zeros(len(symbols) - self.order, np.int64)
        for k in range(self.order):
            context += symbols[self.order - 1 - k:len(symbols) - 1 - k] * self.width**k
        bits = self.cost[self.state[context].astype(np.int64) * self.width + symbols[self.order:]]
        starts = np.concatenate([[0], np.cumsum(sizes + self.order)[:-1]])
        edges = np.stack([starts, starts + sizes], 1).ravel()
        edges = edges[:-1]  # the last text ends with the array
        return np.add.reduceat(bits, edges, axis=0, dtype=np.float64)[::2]

    def predict(self, texts: list[str | None], batch: int = 2_000_000) -> list[tuple[str, float, float | None]]:
        """(language, its share among the languages, bits per byte) for each text."""
        out = [(UNDETERMINED, 0.0, None)] * len(texts)
        work, size = [], 0
        for i, text in enumerate(texts):
            if text and any(map(str.isalpha, text)):
                work.append((i, text.encode("utf-8", "surrogatepass")))
                size += len(work[-1][1])
            if work and (size >= batch or i + 1 == len(texts)):
                lengths = self.code_lengths([raw for _, raw in work])
                best = lengths.argmin(1)
                shares = 1 / np.exp2(np.maximum(lengths.min(1, keepdims=True) - lengths, -1000)).sum(1)
                for (k, raw), b, share, bits in zip(work, best, shares, lengths.min(1), strict=True):
                    out[k] = (self.languages[b], float(share), float(bits) / len(raw))
                work, size = [], 0
        return out


def count_grams(labelled: DataFrame, order: int = ORDER) -> DataFrame:
    """How often each run of ORDER + 1 bytes occurs per language: lang, gram, n."""
    def counted(frames):
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                gap = b" " * order
                data = np.frombuffer(gap + gap.join(t.encode("utf-8", "surrogatepass") for t in texts), np.uint8)
                gram = np.zeros(len(data) - order, np.int64)
                for k in range(order + 1):
                    gram = (gram << 8) | data[k:len(data) - order + k]
                found, n = np.unique(gram, return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": found, "n": n})

    rows = labelled.where("lang is not null and length(text) > 0").select("lang", "text")
    return rows.mapInPandas(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS, order: int = ORDER) -> ContextTrees | None:
    """Context trees from about `docs_per_language` documents of each language; null without any.

    `labelled` has doc_id, text and lang. A language with fewer documents gives all of them; the
    others are sampled by a hash of the id, so a rerun trains on the same ones.
    """
    sizes = labelled.where("lang is not null and length(text) > 0").groupBy("lang").count().collect()
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], min(1.0, docs_per_language / row["count"]))])
    chosen = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("train")), F.lit(1_000_003)) / 1_000_003.0
    return ContextTrees(count_grams(labelled.where(chosen < share[F.col("lang")]), order).toPandas(), order)


def language(text: Column, trees: ContextTrees | None, docs: DataFrame) -> Column:
    """Column of lang, score (0 to 1) and bits_per_byte for a text column of `docs`.

    A null text or one without a letter is `und` with score 0, as is every text if nothing was learned. A very
    long text is coded whole, like any other.
    """
    if trees is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"),
                        F.lit(None).cast("double").alias("bits_per_byte"))
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf(PREDICTION)
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.predict(texts.tolist()), columns=["lang", "score", "bits_per_byte"])

    return predicted(text)


def identify(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """One row per row of `docs`: doc_id, lang_pred, score, bits_per_byte."""
    found = docs.select("doc_id", language(F.col("text"), trees, docs).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits_per_byte")


def keep_identified(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """The rows of `docs` in a known language, unchanged.

    Rejected are texts that are `und`, and those that even the best language's tree codes in more
    bits than their raw bytes take.
    """
    if trees is None:
        return docs
    found = language(F.col("text"), trees, docs)
    return docs.where((found["lang"] != UNDETERMINED) & (found["bits_per_byte"] < RAW_BITS))
