"""Secret scans that look through encodings.

Three kinds of secret are sought in the text as it stands: assignments such as `password = ...`,
access keys, and long hexadecimal strings. Then the text is unwrapped: percent and Unicode escapes
are decoded in place, and base64 strings, also of compressed data, become layers of their own. Base64
that is wrapped into lines is joined first. Each layer is scanned and unwrapped in turn until nothing
new appears. A layer seen before is skipped, so texts that decode to themselves end. Every finding is
mapped back to the characters of the text that it comes from.

Each row is scanned by itself; no rows are exchanged.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import re
import zlib
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST_VALUE = 6

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
ESCAPED_UNIT = re.compile(r"\\[ux]([0-9A-Fa-f]+)")
# Shorter base64 strings can't hold an assignment or a key.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
NEXT_LINE = re.compile(r"[\x20\t]*\r?\n[\x20\t]*([A-Za-z0-9+/_-]+={0,2})")
# Bytes of a compressed layer that are held at once. Larger layers are scanned in pieces that overlap by half.
PIECE = 16 << 20
# Characters that no text holds.
CONTROL = re.compile(r"[\x00-\x08\x0B\x0E-\x1A\x1C-\x1F\x7F]")
INSIDE_CHARACTER = bytes(range(0x80, 0xC0))

Span = tuple[str, int, int]
FOUND = "struct<kind: string, start: int, end: int, depth: int>"


def scan_layer(text: str) -> list[Span]:
    """The secrets that stand in a text as it is: (kind, start, end), leftmost first in each kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _percent(match: str) -> str | None:
    return _as_text(bytes.fromhex(match.replace("%", "")))


def _escape(match: str) -> str | None:
    units = [int(x, 16) for x in ESCAPED_UNIT.findall(match)]
    return b"".join(u.to_bytes(2, "little") for u in units).decode("utf-16-le", "replace")


def _as_text(data: bytes, part: bool = False) -> str | None:
    """The data as text, or null if it is none. A part of a text may begin and end within a character."""
    try:
        text = codecs.utf_8_decode(data.lstrip(INSIDE_CHARACTER) if part else data, "strict", not part)[0]
    except UnicodeDecodeError:
        return None
    return None if CONTROL.search(text) else text


def _inflated(data: bytes) -> Iterator[str | None]:
    """The texts of compressed streams that follow one another, large ones in overlapping pieces."""
    while data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        inflate = zlib.decompressobj(wbits=47)
        try:
            held, part = inflate.decompress(data, PIECE), False
            while len(held) == PIECE and not inflate.eof:
                part = True
                yield _as_text(held, part)
                held = held[PIECE // 2:] + inflate.decompress(inflate.unconsumed_tail, PIECE // 2)
        except zlib.error:
            break  # plain text can begin with the same byte
        if not inflate.eof:
            return
        yield _as_text(held, part)
        data = inflate.unused_data
    yield _as_text(data)


def _base64(match: str) -> Iterator[str]:
    """The texts that a base64 string holds, plain or compressed."""
    bare = match.rstrip("=").translate({ord("-"): "+", ord("_"): "/"})
    if len(bare) % 4 == 1:
        return
    try:
        data = base64.b64decode(bare + "=" * (-len(bare) % 4))
    except binascii.Error:
        return
    yield from filter(None, _inflated(data))


def _wrapped_lines(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The spans of a base64 string and of the lines that go on with it: all as long as it, but for the last."""
    lines, width = [(start, end)], end - start
    while end - start == width and text[end - 1] != "=" and (m := NEXT_LINE.match(text, end)) and len(m[1]) <= width:
        start, end = m.span(1)
        lines.append((start, end))
    return lines


def unwrapped_base64(text: str) -> Iterator[tuple[str, int, int]]:
    """The texts in the base64 strings of a text, each with the span of its string over all lines."""
    at = 0
    while m := BASE64.search(text, at):
        lines = _wrapped_lines(text, *m.span())
        at = 0
        # The last line can also be a word after the string. Lines that make no text together may do so singly.
        for n in range(len(lines), max(len(lines) - 2, 0), -1):
            for plain in _base64("".join(text[a:b] for a, b in lines[:n])):
                at = lines[n - 1][1]
                yield plain, m.start(), at
            if at:
                break
        if not at and len(lines) > 1:
            for a, b in lines[:-1]:
                for plain in _base64(text[a:b]):
                    yield plain, a, b
            at = lines[-1][0]
        at = at or m.end()


class Layer:
    """A decoded text, with the span of the original text that each of its characters comes from.

    `pieces` are (start here, start there, end there or null): a piece with an end maps all its
    characters to that whole span; one without maps them one by one.
    """

    def __init__(self, text: str, pieces: list[tuple[int, int, int | None]], depth: int):
        self.text, self.pieces, self.depth = text, pieces, depth

    def origin(self, start: int, end: int) -> tuple[int, int]:
        first, last = self._piece(start), self._piece(end - 1)
        return (first[1] if first[2] is not None else first[1] + start - first[0],
                last[2] if last[2] is not None else last[1] + end - last[0])

    def _piece(self, at: int) -> tuple[int, int, int | None]:
        low, high = 0, len(self.pieces)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.pieces[middle][0] <= at else (low, middle)
        return self.pieces[low]

    def in_place(self, pattern: re.Pattern, decode) -> Layer | None:
        """The whole text with every match decoded where it stands; null if there is none."""
        parts, pieces, size, at, k = [], [], 0, 0, 0

        def keep(start: int, end: int) -> None:
            """Take over [start, end) with the pieces that it comes from, all after those taken before."""
            nonlocal size, k
            while k < len(self.pieces) and self.pieces[k][0] < end:
                here, there, stop = self.pieces[k]
                until = self.pieces[k + 1][0] if k + 1 < len(self.pieces) else len(self.text)
                low = max(start, here)
                if low < min(end, until):
                    pieces.append((size + low - start, there if stop is not None else there + low - here, stop))
                if until > end:
                    break  # the rest of this piece can be in what is taken next
                k += 1
            parts.append(self.text[start:end])
            size += end - start

        for m in pattern.finditer(self.text):
            if (plain := decode(m[0])) is not None and plain:
                keep(at, m.start())
                pieces.append((size, *self.origin(*m.span())))
                parts.append(plain)
                size += len(plain)
                at = m.end()
        if not at:
            return None
        keep(at, len(self.text))
        return Layer("".join(parts), pieces, self.depth + 1)

    def unwrap(self) -> Iterator[Layer]:
        """The layers directly below this one."""
        if "%" in self.text and (below := self.in_place(PERCENT, _percent)):
            yield below
        if "\\" in self.text and (below := self.in_place(ESCAPE, _escape)):
            yield below
        for plain, start, end in unwrapped_base64(self.text):
            yield Layer(plain, [(0, *self.origin(start, end))], self.depth + 1)


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """All secrets of a text: (kind, start, end, depth), by start, kind as listed, end.

    Depth 0 is the text itself. A secret found at several depths has the smallest.
    """
    if not text:
        return []
    found: dict[Span, int] = {}
    # Layers are unwrapped one at a time, so only those that lead to the present one are held.
    seen, work = {}, [iter([Layer(text, [(0, 0, None)], 0)])]
    while work:
        if not (layer := next(work[-1], None)):
            work.pop()
            continue
        # The same text can stand at several places, so a layer is known by its place too.
        key = (sha256(layer.text.encode("utf-8", "surrogatepass")).digest(), layer.origin(0, 1)) if layer.depth else b""
        if seen.get(key, layer.depth + 1) <= layer.depth:
            continue
        seen[key] = layer.depth
        for kind, start, end in scan_layer(layer.text):
            span = (kind, *layer.origin(start, end))
            found[span] = min(found.get(span, layer.depth), layer.depth)
        work.append(layer.unwrap())
    return sorted(((k, a, b, depth) for (k, a, b), depth in found.items()),
                  key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id and secrets (array of kind, start, end, depth).

    Start and end count characters (code points) of the text, the end exclusive. Null and empty
    texts have no secrets.
    """
    @F.pandas_udf(f"array<{FOUND}>")
    def secrets(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "depth")
        return pd.Series([[dict(zip(names, x, strict=True)) for x in find_secrets(t)] for t in texts], dtype=object)

    return docs.select("doc_id", secrets("text").alias("secrets"))
