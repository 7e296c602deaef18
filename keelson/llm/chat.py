"""Formatting conversations for training, with a mask of the text that a model learns to write.

A compiled template renders each conversation turn by turn.  Control strings inside texts are
escaped, so a text can never open or close a turn, and the escape can be undone exactly.  Rows are
sorted by conversation and turn and streamed through the template: a conversation of any length
needs no more memory than its longest turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.template import Template
from keelson.session import ship_package

#: The default format: each turn's role and text between control strings.
CHAT_TEMPLATE = (
    "{% for message in messages %}<|turn|>{{ message.role | escape }}<|text|>"
    "{% if message.role == 'assistant' %}"
    "{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|end|>\n{% endfor %}")

TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.S)
TURN_END = "<|end|>\n"

#: What may not stand in a text: the start of this format's control strings and the turn marks
#: of other common formats.
CONTROL = r"(\||/?s>|/?INST\])"
_PLAIN = re.compile(rf"([<\[]\\*){CONTROL}")
_ESCAPED = re.compile(rf"([<\[]\\*)\\{CONTROL}")

#: Rows per Arrow batch written.
BATCH_ROWS = 1000

PIECES = "conv_id long, piece long, text string, generated boolean"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def escape(text: str) -> str:
    """Break control strings with a backslash after their first character."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``: one backslash goes from every broken control string."""
    return _ESCAPED.sub(r"\1\2", text)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pa.record_batch(list(map(list, zip(*held))), schema=schema)
            held = []
    if held:
        yield pa.record_batch(list(map(list, zip(*held))), schema=schema)


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns pieces in order (``conv_id``, ``piece``, ``text``, ``generated``); joined, they are the
    formatted conversation, and ``generated`` is its loss mask.  The pieces of a conversation
    follow each other in one partition.  Null roles and texts are empty, null turns come first, and
    rows of the same turn are ordered by role and text; repeated rows stay.
    """
    ship_package(turns.sparkSession)
    schema = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("text", pa.string()),
                        ("generated", pa.bool_())])

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = Template(template, {"escape": escape})
        conversations = groupby(_rows(batches), key=lambda row: row["conv_id"])
        return _batches(((conv, n, text, generated) for conv, messages in conversations
                         for n, (text, generated) in enumerate(compiled.render(messages=messages))),
                        schema)

    order = ["conv_id", "turn", "role", "text"]
    empty = {name: F.coalesce(name, F.lit("")) for name in ("role", "text")}
    return (turns.select(*order).withColumns(empty).repartition("conv_id")
            .sortWithinPartitions(*order).mapInArrow(render, PIECES))


def read_back(pieces: Iterable[tuple[str, bool]]) -> tuple:
    """Turns and loss text of one formatted conversation, as the figures of ``DIGESTS``."""
    turns, loss = hashlib.sha256(), hashlib.sha256()
    n_turns = loss_chars = chars = 0
    held = ""
    for text, generated in pieces:
        chars += len(text)
        if generated:
            plain = unescape(text)
            loss_chars += len(plain)
            loss.update(plain.encode())
        held += text
        if held.endswith(TURN_END):
            for role, said in TURN.findall(held):
                n_turns += 1
                turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
            held = ""
    return n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: turns, loss text and length of each."""
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()),
                        ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), key=lambda row: row["conv_id"])
        return _batches(((conv, *read_back((p["text"], p["generated"]) for p in pieces))
                         for conv, pieces in conversations), schema)

    return format_conversations(turns).mapInArrow(digest, DIGESTS)
