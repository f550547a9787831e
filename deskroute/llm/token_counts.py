"""Token counts of sections, from encoding each whole document once.

Encoding sections one by one gives other tokens than the document has. Here the document is encoded
whole; the character spans of its tokens are joined with the spans of the sections, and a token that
crosses a boundary is allocated by a stated rule:

- `start`: to the section that holds its first byte;
- `end`: to the section that holds its last byte;
- `share`: to each section by its part of the token's bytes.

With `start` and `end`, sections that cover a text add up to the text's tokens exactly.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANKS = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space of this length or more is too much for the split pattern.
LONG_BLANK = re.compile(r"[\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]{100000,}")
RULES = ("start", "end", "share")

SECTION = "struct<section: int, start: int, end: int>"
COUNTED = "array<struct<section: int, start: int, end: int, n_tokens: double, n_crossing: long>>"


class Counter:
    """Byte-level tokenizer that knows how many bytes each token covers."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("sections", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.piece = tiktoken.Encoding("piece", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))

    def edges(self, text: str) -> np.ndarray:
        """The bytes at which the tokens of a text begin, and the end of the text."""
        return np.concatenate([[0], np.cumsum(self.sizes[self.tokens(text)])])

    def tokens(self, text: str) -> np.ndarray:
        """The token ids of a text.

        The pattern makes one piece of white space, but for its last character if more text follows. Very
        long white space is cut out in that way here and encoded by itself.
        """
        found, at = [], 0
        for blank in LONG_BLANK.finditer(text):
            end = blank.end() - (blank.end() < len(text))
            found.append(self.encoding.encode_to_numpy(text[at:blank.start()], disallowed_special=()))
            found.append(self.piece.encode_to_numpy(text[blank.start():end], disallowed_special=()))
            at = end
        return np.concatenate([*found, self.encoding.encode_to_numpy(text[at:], disallowed_special=())])


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    """The tokenizer of a rank file, read once per process."""
    return Counter(path)


def count_sections(edges: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section [start, end), and how many of the tokens it touches it holds in part.

    All places are in bytes. Sections may overlap or leave gaps; each is counted by itself.
    """
    first, last = edges[:-1], edges[1:] - 1
    if rule == "share":
        order = np.arange(len(edges), dtype=np.float64)
        tokens = np.interp(ends, edges, order) - np.interp(starts, edges, order)
    else:
        place = first if rule == "start" else last
        tokens = (np.searchsorted(place, ends) - np.searchsorted(place, starts)).astype(np.float64)
    touched = np.searchsorted(first, ends) - np.searchsorted(last, starts)
    whole = np.searchsorted(edges, ends, "right") - 1 - np.searchsorted(edges, starts)
    return np.where(ends > starts, tokens, 0), np.where(ends > starts, touched - np.maximum(whole, 0), 0)


def line_spans(text: str) -> list[tuple[int, int]]:
    """The lines of a text as character spans; the line break belongs to the line that it ends."""
    spans, at = [], 0
    for line in text.split("\n"):
        spans.append((at, at + len(line) + 1))
        at += len(line) + 1
    return [*spans[:-1], (spans[-1][0], len(text))]


def attribute_tokens(docs: DataFrame, sections: Column | None = None, rule: str = "start",
                     path: str | None = None) -> DataFrame:
    """One row per section of each row of `docs`: doc_id, section, start, end, n_tokens, n_crossing.

    `sections` is an array of (section, start, end) in characters, cut to the text; without it, the
    sections are the lines, numbered from 0. Null and empty texts have one empty line, or the given
    sections with 0 tokens. A null array gives no rows. `path` is a rank file that every executor can
    open, by default the one in the folder that TOKENIZER_DIR names there.
    """
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}; one of {', '.join(RULES)}")

    def counted(text: str | None, spans: list[tuple[int, int, int]] | None) -> list[dict]:
        text = text or ""
        if spans is None:
            spans = [(i, *span) for i, span in enumerate(line_spans(text))]
        use = counter(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
        raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        place = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))  # of each character
        section, start, end = np.array(spans, np.int64).reshape(-1, 3).T
        start, end = np.clip(start, 0, len(text)), np.clip(end, 0, len(text))
        tokens, crossing = count_sections(use.edges(text), place[start], place[end], rule)
        names = ("section", "start", "end", "n_tokens", "n_crossing")
        return [dict(zip(names, x, strict=True)) for x in zip(*(c.tolist() for c in (section, start, end, tokens, crossing)),
                                                             strict=True)]

    if sections is None:
        @F.pandas_udf(COUNTED)
        def count(texts: pd.Series) -> pd.Series:
            return pd.Series([counted(t, None) for t in texts], dtype=object)

        found = count("text")
    else:
        @F.pandas_udf(COUNTED)
        def count(texts: pd.Series, given: pd.Series) -> pd.Series:
            return pd.Series([None if s is None else counted(t, [(x["section"], x["start"], x["end"]) for x in s])
                              for t, s in zip(texts, given, strict=True)], dtype=object)

        found = count("text", sections.cast(f"array<{SECTION}>"))
    return docs.select("doc_id", F.inline(found))
