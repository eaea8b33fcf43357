"""Token ids of a corpus in Arrow files made for random access.

Each file holds one contiguous range of documents. Their ids, with an end id after each document, are packed
into sequences of equal length. A row is one sequence: ``ids`` and ``mask`` are fixed-size lists, so sequence
``k`` lies at a known place and a memory-mapped file gives it without copying. The mask is false only for the
padding after a file's last id. ``texts`` lists the documents that start in the sequence and where.

Tasks write files under names of their own and report them when they are complete. Only reported files
belong to the data, so a task that is lost and run again does no harm.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.byte_level import byte_level_encoder, byte_level_vocabulary, flat_ids
from eventide.llm.stretches import gather, stretches_of
from eventide.session import checkpoint_root, fresh_subdir, save_intermediate

LENGTH = 2048  # ids in a sequence
ROWS = 256  # sequences in a record batch
END_ID = 0


def encoded(texts: pa.Array, encode: Callable[[list[str]], list[list[int]]], kind: type) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of the texts: all ids one after the other with an end id after each text, and the texts' sizes."""
    for part in stretches_of(texts):
        ids, sizes = flat_ids(encode, part.distinct.to_pylist())
        ids, sizes = np.insert(ids.astype(kind), 0, END_ID), np.insert(sizes, 0, 1)
        # Stretch 0 is the end of a text; the others follow it.
        which = np.insert(part.which + 1, part.bounds[1:], 0)
        lengths = sizes[which]
        ends = np.cumsum(lengths)[part.bounds[1:] + np.arange(len(part.bounds) - 1)]
        yield ids[gather((np.cumsum(sizes) - sizes)[which], lengths)], np.diff(ends, prepend=0)


class SequenceWriter:
    """Packs documents into sequences and writes full record batches as they come."""

    def __init__(self, sink, kind: pa.DataType, id_type: pa.DataType, length: int, rows: int):
        self.length, self.size = length, length * rows
        self.texts_type = pa.list_(pa.struct({"id": id_type, "at": pa.int32()}))
        self.schema = pa.schema({"ids": pa.list_(kind, length), "mask": pa.list_(pa.bool_(), length), "texts": self.texts_type})
        self.file = pa.ipc.new_file(sink, self.schema)
        self.ids = np.zeros(0, kind.to_pandas_dtype())
        self.keys, self.starts = pa.array([], id_type), np.zeros(0, np.int64)
        self.n_texts = self.n_ids = 0

    def add(self, keys: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.keys = pa.concat_arrays([self.keys, keys])
        self.ids = np.concatenate([self.ids, ids])
        self.n_texts, self.n_ids = self.n_texts + len(keys), self.n_ids + len(ids)
        full = len(self.ids) - len(self.ids) % self.size
        for first in range(0, full, self.size):
            self._write(first, first + self.size)
        self._drop(full)

    def _drop(self, n: int) -> None:
        gone = int(np.searchsorted(self.starts, n))
        self.ids, self.keys, self.starts = self.ids[n:], self.keys.slice(gone), self.starts[gone:] - n

    def _write(self, first: int, last: int) -> None:
        rows = -(-(last - first) // self.length)
        ids = np.zeros(rows * self.length, self.ids.dtype)
        ids[: last - first] = self.ids[first:last]
        lo, hi = np.searchsorted(self.starts, (first, last))
        row, at = np.divmod(self.starts[lo:hi] - first, self.length)
        texts = pa.StructArray.from_arrays([self.keys.slice(lo, hi - lo), pa.array(at, pa.int32())], fields=list(self.texts_type.value_type))
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), type=self.schema.field("ids").type),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(ids)) < last - first), type=self.schema.field("mask").type),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), texts, type=self.texts_type),
        ]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if len(self.ids):
            self._write(0, len(self.ids))
        self.file.close()


class SequenceFile:
    """Random access to a file's sequences: ``file[k]`` gives the ids and the mask of sequence ``k``."""

    def __init__(self, uri: str):
        store, path = FileSystem.from_uri(uri)
        self.source = pa.memory_map(path) if isinstance(store, LocalFileSystem) else store.open_input_file(path)
        self.reader = pa.ipc.open_file(self.source)
        self.length = self.reader.schema.field("ids").type.list_size
        last = self.reader.num_record_batches - 1
        # All record batches but the last have equally many rows.
        self.batch_rows = self.reader.get_batch(0).num_rows
        self.rows = last * self.batch_rows + self.reader.get_batch(last).num_rows

    def __len__(self) -> int:
        return self.rows

    def __getitem__(self, k: int) -> tuple[np.ndarray, pa.BooleanArray]:
        if not 0 <= k < self.rows:
            raise IndexError(k)
        batch, row = self.reader.get_batch(k // self.batch_rows), k % self.batch_rows
        ids, mask = (batch.column(c).values.slice(row * self.length, self.length) for c in ("ids", "mask"))
        return ids.to_numpy(), mask

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self.reader.get_batch, range(self.reader.num_record_batches))

    def __enter__(self) -> SequenceFile:
        return self

    def __exit__(self, *_) -> None:
        self.source.close()


def write_sequences(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    length: int = LENGTH,
    rows: int = ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write all texts below ``folder`` in rising order of their ids; return one row per file.

    The rows are ``file, place, start, n_texts, n_ids``: ``place`` is the file's place in the order and ``start``
    how many ids lie before it. A record batch holds ``rows`` sequences of ``length`` ids. ``folder`` must be one that all executors and the reader share, as a path or
    URI that Arrow can open. A null or empty text gives its end id alone. Rows with equal ids follow each other in any
    order, null ids come first, and other columns are ignored. Ids take two bytes where the vocabulary allows it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        description = file.read()
    # The tokenizer file has a fixed size, so every task may hold it.
    shared = docs.sparkSession.sparkContext.broadcast(description)
    kind = pa.uint16() if max(max(ids.values(), default=0) for ids in byte_level_vocabulary(description)) < 1 << 16 else pa.uint32()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, place = byte_level_encoder(shared.value, with_special=True), TaskContext.get().partitionId()
        store, path = FileSystem.from_uri(folder)
        name, writer = f"{place:06d}-{uuid.uuid4().hex}.arrow", None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                store.create_dir(path, recursive=True)
                sink = store.open_output_stream(f"{path}/{name}")
                writer = SequenceWriter(sink, kind, batch.column("id").type, length, rows)
            first = 0
            for ids, sizes in encoded(batch.column("text"), encode, kind.to_pandas_dtype()):
                writer.add(batch.column("id").slice(first, len(sizes)), ids, sizes)
                first += len(sizes)
        if writer is not None:
            writer.close()
            sink.close()
            row = {"file": f"{folder}/{name}", "place": place, "n_texts": writer.n_texts, "n_ids": writer.n_ids}
            yield pa.RecordBatch.from_pylist([row])

    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = kept.repartitionByRange("id").sortWithinPartitions("id")
    files = save_intermediate(ordered.mapInArrow(run, "file string, place long, n_texts long, n_ids long"), "sequence-files")
    # One row per file, so the running sum is small whatever the files hold.
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", "place", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_texts", "n_ids")


def _text_digests(file: str, start: int) -> Iterator[pa.RecordBatch]:
    """The texts of one file with their starts, sizes and checksums; a text may span record batches."""
    names = ["id", "start", "n_tokens", "ids_crc32"]
    with SequenceFile(file) as sequences:
        key, open_text, at, size, crc = None, False, start, 0, 0
        for batch in sequences.batches():
            ids = batch.column("ids").values.to_numpy().astype("<u4")[: batch.column("mask").values.true_count]
            texts = batch.column("texts")
            row = np.repeat(np.arange(len(texts)), texts.value_lengths().to_numpy())
            keys, places = texts.flatten().flatten()
            kinds, keys = [keys.type, *[pa.int64()] * 3], keys.to_pylist()
            cuts = [0, *(row * sequences.length + places.to_numpy()).tolist(), len(ids)]
            done = []
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if k:  # a text starts here, so the one before it is complete
                    if open_text:
                        done.append((key, at, size, crc))
                    key, open_text, at, size, crc = keys[k - 1], True, at + size, 0, 0
                size, crc = size + b - a, zlib.crc32(ids[a:b], crc)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*done)) or [[]] * 4, kinds)], names)
        if open_text:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((key, at, size, crc), kinds)], names)


def read_text_digests(files: DataFrame, id_type: str) -> DataFrame:
    """``id, start, n_tokens, ids_crc32`` of every text in the files that ``write_sequences`` reports.

    ``start`` counts the ids of all texts before it; the checksum is that of the ids as little-endian unsigned
    32-bit integers, end id included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _text_digests(row["file"], row["start"])

    spread = files.repartitionByRange(max(files.count(), 1), "place")
    return spread.select("file", "start").mapInArrow(run, f"id {id_type}, start long, n_tokens long, ids_crc32 long")


def sequence_digests_job(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the ``documents`` table as sequences below the shared checkpoint folder and read the files back.

    The tokenizer file defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_sequences(docs, fresh_subdir(checkpoint_root(spark), "sequences"), path)
    return read_text_digests(files, docs.schema["doc_id"].dataType.simpleString()).withColumnRenamed("id", "doc_id")
