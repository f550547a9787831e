"""Conversations as training text: every turn between control strings, with the assistant's texts marked.

    <|im_start|>role
    text<|im_end|>

The text is written by a grammar, and a parser of that grammar reads it back before it is accepted. A turn
that does not come back as it was, since its text holds a control string or something that looks
escaped, is escaped, until the whole conversation comes back identical. Other turns stay as they are.

In an escaped text one backslash is added between `<` and `|`, also where backslashes already stand
there. In an escaped role a backslash, a line break and `|` are written as `\\\\`, `\\n` and `\\p`.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from deskroute.llm.conversations import in_order, packed, plain_turns

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
# A conversation longer than this many characters is written as several rows of whole turns.
ROW_CHARS = 1 << 20

CONTROL = re.compile(r"<\|\w+\|>")
OPENABLE = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")
ROLE_CODES = {"\\": "\\\\", "\n": "\\n", "|": "\\p"}
ROLE_LETTERS = {code[1]: plain for plain, code in ROLE_CODES.items()}

Turn = tuple[str, str]


def escape(turn: Turn) -> Turn:
    role, text = turn
    return "".join(ROLE_CODES.get(c, c) for c in role), OPENABLE.sub(r"<\\\1|", text)


def unescape_text(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: ROLE_LETTERS.get(m[1], m[0]), role)


def render(turns: list[Turn]) -> str:
    return "".join(f"{OPEN}{role}\n{text}{CLOSE}" for role, text in turns)


def parse(formatted: str) -> list[tuple[Turn, int, int]] | None:
    """The turns of a formatted text, each with the start and end of its text; null if it breaks the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        if not formatted.startswith(OPEN, at):
            return None
        line = formatted.find("\n", at)
        control = CONTROL.search(formatted, line + 1)
        if line < 0 or control is None or not formatted.startswith(CLOSE, control.start()):
            return None
        role = formatted[at + len(OPEN):line]
        if CONTROL.search(role):
            return None
        turns.append(((unescape_role(role), unescape_text(formatted[line + 1:control.start()])), line + 1, control.start()))
        at = control.start() + len(CLOSE)
    return turns


def comes_back(written: list[Turn], turns: list[Turn]) -> bool:
    found = parse(render(written))
    return found is not None and [turn for turn, _, _ in found] == turns


def format_turns(turns: list[Turn]) -> str:
    """The formatted text of some turns, which parses back to exactly these turns."""
    written = turns
    while not comes_back(written, turns):
        conflicts = [not comes_back([w], [t]) for w, t in zip(written, turns)]
        written = [escape(t) if bad else w for bad, w, t in zip(conflicts, written, turns)]
    return render(written)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Formatted text of all conversations of a table of conv_id, turn, role and text.

    Columns: conv_id; part, from 0; formatted; and loss, the [start, end) places in it of the texts to
    learn from, which are the assistant's, in characters. The parts of a conversation follow each other in one
    partition; all but those beyond ROW_CHARS have a single part, and each part holds whole turns.

    Turns are taken by turn (null first), then role and text. A null role or text is empty; repeated rows
    are turns of their own; rows without conv_id are left out; an empty table gives no rows. Other columns
    are ignored.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()),
                        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, part, turns, size, out = None, 0, [], 0, []

        def finish() -> None:
            nonlocal part, turns, size
            if turns:
                formatted = format_turns(turns)
                loss = [{"start": start, "end": end} for (role, _), start, end in parse(formatted) if role == LEARNED_ROLE]
                out.append({"conv_id": conversation, "part": part, "formatted": formatted, "loss": loss})
            part, turns, size = part + 1, [], 0

        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != conversation or size > ROW_CHARS:
                    finish()
                    part = part if conv_id == conversation else 0
                    conversation = conv_id
                turns.append((role, text))
                size += len(text)
            yield pa.RecordBatch.from_pylist(out, schema)
            out.clear()
        finish()
        yield pa.RecordBatch.from_pylist(out, schema)

    return in_order(plain_turns(conversations), "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(
        write, "conv_id bigint, part bigint, formatted string, loss array<struct<start: bigint, end: bigint>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted text says, per conversation: conv_id, n_turns, turns_sha256, loss_chars, loss_sha256
    and formatted_chars.

    The first digest is of role, line break, text and line break of every turn; the second is of the texts to
    learn from, without their escapes. `formatted` is as `format_conversations` returns it: the parts of a
    conversation follow each other.
    """
    schema = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
              "formatted_chars bigint")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, done = None, []
        n_turns, loss_chars, chars, turns_sha, loss_sha = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
        for batch in batches:
            for conv_id, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss"))):
                if conv_id != conversation:
                    if conversation is not None:
                        done.append((conversation, n_turns, turns_sha.hexdigest(), loss_chars, loss_sha.hexdigest(), chars))
                    conversation = conv_id
                    n_turns, loss_chars, chars, turns_sha, loss_sha = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                for (role, said), _, _ in parse(text):
                    turns_sha.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for place in loss:
                    learned = unescape_text(text[place["start"]:place["end"]])
                    loss_sha.update(learned.encode())
                    loss_chars += len(learned)
                chars += len(text)
            yield packed(done, schema)
            done = []
        if conversation is not None:
            yield packed([(conversation, n_turns, turns_sha.hexdigest(), loss_chars, loss_sha.hexdigest(), chars)], schema)

    return formatted.select("conv_id", "formatted", "loss").mapInArrow(read, schema)
