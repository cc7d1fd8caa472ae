"""Chat training texts assembled column by column.

A turn is written as a header with its role, its text and an end mark.
Control strings inside a text are escaped, so only the template writes real
ones and every text can be read back.  The bytes of all turns of a batch go
into one buffer: lengths give offsets, and offsets give where each header and
text is copied to, without a loop over rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
ANSWERS = "assistant"
# A role is one line; a line break in it becomes this control string.
_BREAK = "<|br|>"


def escape(texts: pa.Array) -> pa.Array:
    """Put one more backslash into each ``<|``, ``<\\|``, ..., so that no ``<|`` is left."""
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(texts: pa.Array) -> pa.Array:
    """The texts before ``escape``."""
    return pc.replace_substring_regex(texts, r"<\\(\\*)\|", r"<\1|")


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in a row, and the length of each."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8), np.diff(offsets)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all turns, the length of each turn, and where its text begins and ends within all."""
    roles = pc.replace_substring(escape(roles), "\n", _BREAK)
    parts = [pa.array([START] * len(roles)), roles, pa.array(["\n"] * len(roles)), escape(texts), pa.array([END + "\n"] * len(roles))]
    columns = [_bytes(part) for part in parts]
    lengths = np.array([length for _, length in columns])
    turns = lengths.sum(0)
    ends = np.cumsum(turns)
    begins = (ends - turns) + np.cumsum(lengths, axis=0) - lengths
    out = np.empty(int(turns.sum()), np.uint8)
    for (data, length), begin in zip(columns, begins):
        source = np.cumsum(length) - length
        out[np.arange(len(data)) + np.repeat(begin - source, length)] = data
    return out, turns, begins[3], begins[3] + lengths[3]


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation, with its answers marked for the loss.

    ``turns`` has ``conv_id, turn, role, text``.  Returns ``conv_id``,
    ``n_turns``, ``formatted`` and ``loss_spans``: the byte ranges (end
    exclusive) of all texts by the assistant, in order.  Null roles and texts
    count as empty.  Turns with equal numbers follow each other by role and
    text, and repeated rows are turns of their own; null numbers come first.
    Turns without ``conv_id`` are one conversation.  Other columns are
    ignored.  A conversation is one record, so it has to fit in a task.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.select("conv_id").schema.simpleString()[7:-1].replace(":", " ")

    def write(table: pa.Table) -> pa.RecordBatch:
        ids = pc.dictionary_encode(table["conv_id"].combine_chunks(), null_encoding="encode").indices.to_numpy()
        firsts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        data, lengths, begins, ends = assemble(table["role"].combine_chunks(), table["text"].combine_chunks())
        offsets = np.append(0, np.cumsum(lengths))[np.append(firsts, len(ids))]
        formatted = pa.LargeStringArray.from_buffers(len(firsts), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())
        conversation = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(ids))))
        answers = pc.equal(table["role"], ANSWERS).to_numpy()
        own = offsets[conversation[answers]]
        spans = pa.StructArray.from_arrays([pa.array(begins[answers] - own), pa.array(ends[answers] - own)], ["start", "end"])
        at = np.append(0, np.cumsum(np.bincount(conversation[answers], minlength=len(firsts))))
        n_turns = np.bincount(conversation)
        columns = [table["conv_id"].combine_chunks().take(pa.array(firsts)), pa.array(n_turns), formatted, pa.ListArray.from_arrays(pa.array(at, pa.int32()), spans)]
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "n_turns", "formatted", "loss_spans"])

    def format_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = pc.dictionary_encode(batch.column(0), null_encoding="encode").indices.to_numpy()
            cut = int(np.flatnonzero(ids != ids[-1])[-1]) + 1 if (ids != ids[-1]).any() else 0
            # The last conversation may go on in the next batch.
            if cut or (held and held[0].column(0)[0] != batch.column(0)[0]):
                yield write(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield write(pa.Table.from_batches(held))

    schema = f"{kind}, n_turns long, formatted string, loss_spans array<struct<start: long, end: long>>"
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(format_, schema)


def read_back(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    turns = [turn.removesuffix(END + "\n").split("\n", 1) for turn in formatted.split(START)[1:]]
    roles = unescape(pa.array([role.replace(_BREAK, "\n") for role, _ in turns], pa.string())).to_pylist()
    return list(zip(roles, unescape(pa.array([text for _, text in turns], pa.string())).to_pylist()))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Checksums of the turns and of the text under the loss mask, read back from the formatted conversations."""

    @F.pandas_udf("turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, marked in zip(formatted, spans):
            data = text.encode()
            answers = [data[span["start"] : span["end"]].decode() for span in marked]
            loss = "".join(unescape(pa.array(answers, pa.string())).to_pylist())
            said = "".join(f"{role}\n{text}\n" for role, text in read_back(text))
            out.append((hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        return pd.DataFrame(out, columns=["turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    found = format_conversations(turns).withColumn("digest", digest("formatted", "loss_spans"))
    return found.select("conv_id", "n_turns", "digest.*")
