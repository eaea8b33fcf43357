"""Fill-in-the-middle training texts, made by moving pieces instead of copying text.

A document is a piece table: descriptors that name a buffer, a start and an end. One buffer is the
text itself, the other holds the sentinels; neither is ever changed. Cutting a document splits
descriptors, an arrangement permutes them, and the inverse permutation restores the document. Digests
run over the descriptors, so the moved text is only written out once, as the result.

Two arrangements exist. ``psm`` gives prefix, suffix, middle and ``spm`` suffix, prefix, middle, each
after its sentinel. Cuts fall between lines. Which cuts and which arrangement a document gets depends
only on its id and a seed, so runs agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT, MARKS = 0, 1  # the two buffers
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}  # prefix 0, middle 1, suffix 2
OUTPUT_BYTES = 1 << 25


class Piece(NamedTuple):
    buffer: int
    start: int
    end: int


@dataclass(frozen=True)
class Sentinels:
    """The strings that stand before a prefix, a middle and a suffix."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self):
        marks = [m.encode() for m in (self.prefix, self.middle, self.suffix)]
        # Otherwise a sentinel could also be read at another place, across the end of a piece.
        pairs = [(i, a, j, b) for i, a in enumerate(marks) for j, b in enumerate(marks)]
        overlaps = any(a.endswith(b[:n]) for _, a, _, b in pairs for n in range(1, len(b)))
        if not all(marks) or overlaps or any(b in a for i, a, j, b in pairs if i != j):
            raise ValueError("no sentinel may be empty, hold another one, or end with the start of one")

    @property
    def encoded(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix.encode(), self.middle.encode(), self.suffix.encode()

    def pieces(self) -> list[Piece]:
        ends = np.cumsum([len(m) for m in self.encoded]).tolist()
        return [Piece(MARKS, a, b) for a, b in zip([0, *ends], ends)]


def cut(pieces: list[Piece], places: list[int]) -> list[list[Piece]]:
    """Split a document after the given numbers of bytes, in rising order; parts may be empty."""
    parts, rest, at = [], list(pieces), 0
    for place in places:
        part = []
        while rest and at + rest[0].end - rest[0].start <= place:
            part.append(rest.pop(0))
            at += part[-1].end - part[-1].start
        if rest and place > at:
            buffer, start, end = rest[0]
            part.append(Piece(buffer, start, start + place - at))
            rest[0] = Piece(buffer, start + place - at, end)
            at = place
        parts.append(part)
    return [*parts, rest]


def arrange(parts: list[list[Piece]], marks: list[Piece], form: str) -> list[Piece]:
    return [p for k in ORDERS[form] for p in (marks[k], *parts[k])]


def restored(output: memoryview, form: str, sentinels: Sentinels) -> list[Piece]:
    """Descriptors over an output text that spell the document it was made from."""
    whole = Piece(TEXT, 0, len(output))
    if form == "plain":
        return [whole]
    marks, data, places, at = sentinels.encoded, bytes(output), [], 0
    for k in ORDERS[form]:
        at = data.index(marks[k], at)
        places += [at, at + len(marks[k])]
        at = places[-1]
    # Parts 2, 4 and 6 follow the three sentinels.
    parts = cut([whole], places)[2::2]
    inverse = sorted(range(3), key=ORDERS[form].__getitem__)
    return [p for k in inverse for p in parts[k]]


def digest(pieces: list[Piece], buffers: tuple[memoryview, memoryview]) -> str:
    running = hashlib.sha256()
    for buffer, start, end in pieces:
        running.update(buffers[buffer][start:end])
    return running.hexdigest()


def characters(data: np.ndarray) -> int:
    """Code points in UTF-8 bytes."""
    return len(data) - int(np.count_nonzero((data & 0xC0) == 0x80))


@dataclass(frozen=True)
class Choice:
    """How often texts are rearranged, and how often with the suffix first, in percent."""

    rate: int = 100
    suffix_first: int = 50
    seed: int = 7

    def numbers(self, key: str) -> list[int]:
        digits = hashlib.sha256(f"{self.seed}:{key}".encode()).hexdigest()
        return [int(digits[k : k + 8], 16) for k in (0, 8, 16, 24)]


def _texts(column: pa.Array) -> Iterator[memoryview]:
    """The UTF-8 bytes of each value (null: empty), without copying."""
    column = column.cast(pa.large_string())
    data = memoryview(column.buffers()[2] or b"") if len(column) else b""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1].tolist() if len(column) else [0]
    valid = column.is_valid().to_pylist()
    for a, b, there in zip(offsets, offsets[1:], valid):
        yield data[a:b] if there else data[0:0]


def _rearranged(batch: pa.RecordBatch, choice: Choice, sentinels: Sentinels) -> Iterator[tuple]:
    marks, mark_pieces = memoryview(b"".join(sentinels.encoded)), sentinels.pieces()
    for key, text in zip(batch.column("key").to_pylist(), _texts(batch.column("text"))):
        data = np.frombuffer(text, np.uint8)
        ends = np.flatnonzero(data == 10) + 1
        if len(data) and (not len(ends) or ends[-1] < len(data)):
            ends = np.append(ends, len(data))
        one, two, rate, order = choice.numbers(key or "")
        whole = bytes(text)
        pieces, form, sizes = [Piece(TEXT, 0, len(text))], "plain", (None, None)
        if whole and rate % 100 < choice.rate and not any(m in whole for m in sentinels.encoded):
            form = "spm" if order % 100 < choice.suffix_first else "psm"
            units = sorted((one % (len(ends) + 1), two % (len(ends) + 1)))
            first, second = (int(ends[u - 1]) if u else 0 for u in units)
            pieces = arrange(cut(pieces, [first, second]), mark_pieces, form)
            sizes = characters(data[:first]), characters(data[first:second])
        buffers = text, marks
        yield len(ends), form, *sizes, b"".join(buffers[b][s:e] for b, s, e in pieces), digest(pieces, buffers)


def _in_parts(rows: Iterator[tuple], ids: pa.Array, schema: pa.Schema, wide: int) -> Iterator[pa.RecordBatch]:
    """Batches of the rows behind their ids, cut so that the texts in column ``wide`` stay within ``OUTPUT_BYTES``."""
    held, size, first = [], 0, 0

    def batch() -> pa.RecordBatch:
        columns = [pa.array(c, f.type) for c, f in zip(zip(*held), schema)]
        return pa.RecordBatch.from_arrays([ids.slice(first, len(held)), *columns], ["id", *schema.names])

    for row in rows:
        held.append(row)
        size += len(row[wide])
        if size > OUTPUT_BYTES:
            yield batch()
            first, held, size = first + len(held), [], 0
    if held:
        yield batch()


def fill_in_middle(
    docs: DataFrame, choice: Choice = Choice(), sentinels: Sentinels = Sentinels(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, n, form, prefix_chars, middle_chars, output, output_sha256`` of every row.

    ``n`` is the number of lines and ``form`` the arrangement. A text that is null, empty, holds a sentinel
    or isn't chosen keeps its form: ``form`` is ``plain``, ``output`` the text, and both sizes are null.
    A document with few lines may get an empty prefix, middle or suffix. Rows with equal ids are cut by the
    same numbers, a null id counts as an empty one, and other columns are ignored.
    """
    kept = docs.select(F.col(id_col).alias("id"), F.col(id_col).cast("string").alias("key"), F.col(text_col).cast("string").alias("text"))
    schema = pa.schema(
        {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.binary(), "output_sha256": pa.string()}
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _in_parts(_rearranged(batch, choice, sentinels), batch.column("id"), schema, 4)

    made = kept.mapInArrow(
        run,
        f"id {kept.schema['id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output binary, output_sha256 string",
    )
    return made.withColumn("output", F.col("output").cast("string")).withColumnRenamed("id", id_col)


def restore(
    arranged: DataFrame, sentinels: Sentinels = Sentinels(), output_col: str = "output", form_col: str = "form"
) -> DataFrame:
    """``arranged`` with ``text_sha256`` and ``text``, the original text, from output and form alone."""
    inputs = arranged.withColumn("_output", F.col(output_col).cast("string")).withColumn("_form", F.col(form_col))
    kept = arranged.drop(output_col)
    names = kept.columns

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for output, form in zip(_texts(batch.column("_output")), batch.column("_form").to_pylist()):
            pieces = restored(output, form or "plain", sentinels)
            yield b"".join(output[s:e] for _, s, e in pieces), digest(pieces, (output, output))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"text": pa.binary(), "text_sha256": pa.string()})
        for batch in batches:
            ids = pa.array(range(batch.num_rows), pa.int64())
            for part in _in_parts(rows(batch), ids, schema, 0):
                old = batch.slice(part.column("id")[0].as_py(), part.num_rows)
                yield pa.RecordBatch.from_arrays([*(old.column(c) for c in names), *part.columns[1:]], [*names, *schema.names])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    made = inputs.select(*names, "_output", "_form").mapInArrow(run, f"{fields}, text binary, text_sha256 string")
    return made.withColumn("text", F.col("text").cast("string"))


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Arrangement of every text in the ``documents`` table, with digests of the output and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return restore(made).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.col("text_sha256").alias("restored_sha256")
    )
