r"""Chat formatting: typed content parts flattened to marked, reversible text.

A turn's content is a list of parts.  A visitor with one method for each kind
of part turns them into text: text parts as they are, and each image, audio or
document part into a numbered placeholder, for which it records the attachment
and the tokens that the placeholder will expand to.

A turn reads ``### role: content</turn>`` and a line break.  A backslash goes
before every control string, and every backslash, inside roles and texts, so
the formatted text can always be read back, whatever the texts say.

Conversations are shuffled by id, sorted by turn and streamed, so a task holds
one piece of a conversation at a time.  A conversation longer than
``max_chars`` continues in further rows, cut between turns.

Defined cases: null roles, texts and contents count as empty; turns with equal
numbers follow each other by role, then by content; repeated rows are turns of
their own; turns without a conversation id form one conversation without id.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OPEN, COLON, CLOSE = "### ", ": ", "</turn>\n"

_CONTROL = re.compile(r"\\|###|</turn>|<\|")
_ROLE_CONTROL = re.compile(r"\\|###|</turn>|<\||:")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|<\||:)")
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)

#: What a content part holds; fields that its kind does not use stay null.
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"

#: One row of formatted text.  Loss spans are code points [start, end) of ``formatted``.
FORMATTED = (
    "piece int, formatted string, n_turns int, loss_spans array<struct<start:int,end:int>>, "
    "attachments array<struct<turn:int,slot:int,kind:string,ref:string,n_tokens:int>>"
)

#: What is read back from a conversation; lengths are in code points.
DIGESTS = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, attachment_tokens long"
)


def escape(text: str, control: re.Pattern = _CONTROL) -> str:
    return control.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class Flattener:
    """Visits the parts of a conversation's contents in order.

    Neighbouring text parts are joined before they are escaped, so a control
    string that only arises where two of them meet is escaped as well.
    """

    def __init__(self, patch: int = 28, audio_tokens_per_second: float = 25.0, tokens_per_page: int = 512):
        self.patch = patch
        self.audio_rate = audio_tokens_per_second
        self.page_tokens = tokens_per_page
        self.attachments: list[dict] = []
        self.slots = 0

    def flatten(self, turn: int, parts: list[dict]) -> str:
        out, plain = [], []
        for part in parts:
            kind = part["kind"] or "text"
            if kind == "text":
                plain.append(part["text"] or "")
                continue
            visit = getattr(self, f"tokens_of_{kind}", None)
            if visit is None:
                raise ValueError(f"unknown kind of content part: {kind}")
            out += [escape("".join(plain)), f"<|{kind}:{self.slots}|>"]
            plain = []
            self.attachments.append({"turn": turn, "slot": self.slots, "kind": kind, "ref": part["ref"], "n_tokens": visit(part)})
            self.slots += 1
        return "".join([*out, escape("".join(plain))])

    def tokens_of_image(self, part: dict) -> int:
        return math.ceil((part["width"] or 0) / self.patch) * math.ceil((part["height"] or 0) / self.patch)

    def tokens_of_audio(self, part: dict) -> int:
        return math.ceil((part["seconds"] or 0) * self.audio_rate)

    def tokens_of_document(self, part: dict) -> int:
        return (part["pages"] or 0) * self.page_tokens


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from batch.slice(start, 1000).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, max_chars: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("formatted") or "")
        if len(held) >= 1000 or size > max_chars:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(turns: DataFrame, loss_role: str = "assistant", max_chars: int = 1 << 20) -> DataFrame:
    """One row for each conversation: its formatted text, loss mask and attachments.

    ``turns`` has conv_id, turn, role and ``content``, an array of ``PART``; other
    columns are left out.  The mask covers the contents of ``loss_role``'s turns.
    """
    ordered = (
        turns.select("conv_id", "turn", "role", F.col("content").cast(f"array<{PART}>").alias("content"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "content")
    )
    schema = turns.select("conv_id").schema
    for field in StructType.fromDDL(FORMATTED):
        schema = schema.add(field)
    arrow = to_arrow_schema(schema)

    def pieces(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, own in groupby(rows, key=lambda r: r["conv_id"]):
            flat, text, size, spans, n, piece = Flattener(), [], 0, [], 0, 0
            for turn, row in enumerate(own):
                if size > max_chars:
                    yield {"conv_id": conv_id, "piece": piece, "formatted": "".join(text), "n_turns": n, "loss_spans": spans, "attachments": flat.attachments}
                    text, size, spans, n, piece, flat.attachments = [], 0, [], 0, piece + 1, []
                head = OPEN + escape(row["role"] or "", _ROLE_CONTROL) + COLON
                body = flat.flatten(turn, row["content"] or [])
                if row["role"] == loss_role:
                    spans.append({"start": size + len(head), "end": size + len(head) + len(body)})
                text += [head, body, CLOSE]
                size += len(head) + len(body) + len(CLOSE)
                n += 1
            yield {"conv_id": conv_id, "piece": piece, "formatted": "".join(text), "n_turns": n, "loss_spans": spans, "attachments": flat.attachments}

    return ordered.mapInArrow(lambda batches: _batches(pieces(_rows(batches)), arrow), schema)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted text; placeholders stay as they are written."""
    at = 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if turn is None:
            raise ValueError(f"no turn starts at character {at}")
        yield unescape(turn[1]), unescape(turn[2])
        at = turn.end()


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back and digests their turns and the text under the loss mask.

    Takes the rows just as ``format_conversations`` gives them: the pieces of a
    conversation follow each other in one partition, and are digested as they pass.
    """
    schema = formatted.select("conv_id").schema
    for field in StructType.fromDDL(DIGESTS):
        schema = schema.add(field)
    arrow = to_arrow_schema(schema)

    def digests(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, pieces in groupby(rows, key=lambda r: r["conv_id"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n = loss_chars = chars = tokens = 0
            for row in pieces:
                for role, text in parse_turns(row["formatted"]):
                    turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                    n += 1
                for span in row["loss_spans"]:
                    text = unescape(row["formatted"][span["start"] : span["end"]])
                    loss.update(text.encode("utf-8", "surrogatepass"))
                    loss_chars += len(text)
                chars += len(row["formatted"])
                tokens += sum(a["n_tokens"] for a in row["attachments"])
            yield {"conv_id": conv_id, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars, "attachment_tokens": tokens}

    return formatted.mapInArrow(lambda batches: _batches(digests(_rows(batches)), arrow), schema)
