"""Chat examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are the context, and only
that reply is trainable. Turns are marked by control strings; control strings inside texts are
escaped by a backslash after their first character, which reading takes out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")
BATCH_CHARS = 4 << 20

_REST = "|".join(re.escape(c[1:]) for c in CONTROL)
_ESCAPE = re.compile(rf"([<\[])(?=\\*(?:{_REST}))")
_UNESCAPE = re.compile(rf"([<\[])\\(?=\\*(?:{_REST}))")
_TURN = re.compile(rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def turn_marks(role: str) -> tuple[str, str]:
    """What stands before and after a turn's text."""
    return f"{START}{escape(role.replace('%', '%25').replace(chr(10), '%0A'))}\n", f"{END}\n"


def read_turns(example: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted example."""
    return [
        (unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text)) for role, text in _TURN.findall(example)
    ]


def _expand(target_role: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        waiting = 0
        conversation, number, context, untold = None, 0, "", False

        def packed() -> pa.RecordBatch:
            columns = zip(("conv_id", "example", "text", "reply_start", "reply_end"), (pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32()), zip(*rows))
            names, kinds, values = zip(*columns)
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], list(names))

        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id is None or conv_id != conversation:
                    if untold:
                        rows.append((conversation, number, context, len(context), len(context)))
                    conversation, number, context = conv_id, 0, ""
                before, after = turn_marks(role or "")
                start = len(context) + len(before)
                text = escape(text or "")
                context += before + text + after
                untold = role != target_role
                if not untold:
                    rows.append((conversation, number, context, start, start + len(text)))
                    number += 1
                    waiting += len(context)
                if waiting > BATCH_CHARS:
                    yield packed()
                    rows, waiting = [], 0
        if untold:
            rows.append((conversation, number, context, len(context), len(context)))
        if rows:
            yield packed()

    return run


def prefix_examples(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    target_role: str = "assistant",
) -> DataFrame:
    """One training example for each assistant turn, with all turns before it as context.

    Returns ``conv_id``, ``example`` (0, 1 and so on), the formatted ``text``, and ``reply_start`` and
    ``reply_end``, the code points of the text that are trainable. Turns after the last reply close
    the conversation as an example with nothing trainable, so every turn can be read back from a
    conversation's last example. The examples of a conversation follow one another in one
    partition.

    A null role or text is empty. A null turn comes first; equal turns are ordered by role and text, and
    repeated rows stay. A turn without conversation id is a conversation of its own. Other columns
    are ignored, whatever their names. An empty table gives an empty result.

    Contexts repeat by nature: a conversation of n turns gives text in proportion to n squared. A
    task holds one conversation's text and a few megabytes of examples at a time.
    """
    ordered = (
        turns.select(
            F.col(f"`{id_column}`").cast("long").alias("conv_id"),
            F.col(f"`{turn_column}`").alias("turn"),
            F.col(f"`{role_column}`").cast("string").alias("role"),
            F.col(f"`{text_column}`").cast("string").alias("text"),
        )
        .withColumn("spread", F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")))
        .repartition("conv_id", "spread")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.select("conv_id", "role", "text").mapInArrow(
        _expand(target_role), "conv_id long, example int, text string, reply_start int, reply_end int"
    )
