"""Exact duplicates by counting quotient filters, verified on the texts' bytes.

Every partition of documents builds a counting quotient filter of its 64-bit text
fingerprints: the leading 16 bits choose a run, the other 48 are kept as sorted remainders with
their counts. Filters of all partitions merge without loss, block by block, because a block is
a sorted list; a text copied a billion times is one entry per partition. Only documents whose
fingerprint counts more than one go on to verification, which groups them by their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.joins import bounded_join
from eventide.llm.near_duplicates import whole_groups
from eventide.session import save_intermediate

RUN_BITS, BLOCK_BITS = 16, 12  # runs of a filter; a block is the unit that is merged by one task
REMAINDER_BYTES = (64 - RUN_BITS) // 8


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null equals the empty text. Of
    equal texts the row with the largest id stays. Several rows of one id each count in
    ``group_size``. Other columns of ``docs`` are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_col).alias("id"), lower_ascii(F.col(text_col)).alias("text"))
    prints = save_intermediate(
        texts.select("id", F.xxhash64("text").alias("fingerprint"), F.unhex(F.sha2("text", 256)).alias("digest")),
        "fingerprints",
    )
    repeated = repeated_fingerprints(prints.select("fingerprint"))
    suspects = bounded_join(texts.withColumn("fingerprint", F.xxhash64("text")), repeated.select("fingerprint"), "fingerprint", "left_semi")
    groups = suspects.groupBy("text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.where("group_size > 1").select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size")
    found = bounded_join(prints, save_intermediate(groups, "equal-texts"), "digest", "left")
    keep = F.coalesce("keep_id", "id")
    return found.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (keep == F.col("id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts in the ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """``fingerprint, copies`` for each value of the one BIGINT column that occurs more than once."""
    filters = fingerprints.mapInArrow(build_filter, "block int, runs binary, remainders binary, counts binary")
    blocks = filters.repartition("block").sortWithinPartitions("block")
    return save_intermediate(blocks.mapInArrow(merge_filters, "fingerprint long, copies long"), "repeated-fingerprints")


def build_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partition's counting quotient filter, as rows of one block each."""
    columns = [batch.column(0).to_numpy().view(np.uint64) for batch in batches]
    if not columns:
        return
    values, counts = np.unique(np.concatenate(columns), return_counts=True)
    run = (values >> np.uint64(64 - RUN_BITS)).astype(np.int64)
    per_run = np.bincount(run, minlength=1 << RUN_BITS).astype(np.uint32).reshape(1 << BLOCK_BITS, -1)
    ends = np.cumsum(per_run.sum(1, dtype=np.int64))
    remainders = values.view(np.uint8).reshape(-1, 8)[:, :REMAINDER_BYTES]
    rows = [
        (block, per_run[block].tobytes(), remainders[a:b].tobytes(), counts[a:b].tobytes())
        for block, (a, b) in enumerate(zip([0, *ends[:-1]], ends))
        if b > a
    ]
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
        ["block", "runs", "remainders", "counts"],
    )


def merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the same blocks of many filters; give the fingerprints whose counts add up to more than one."""
    for rows in whole_groups(batches, "block"):
        values, order, counts = _entries(rows)
        edges = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
        total = np.add.reduceat(counts[order], edges)
        more = total > 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(values[edges[more]].view(np.int64)), pa.array(total[more])], ["fingerprint", "copies"]
        )


def _entries(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All fingerprints of the blocks in order, the order itself, and the counts as stored."""
    join = lambda name, kind: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
    per_run = join("runs", np.uint32)
    width = 1 << (RUN_BITS - BLOCK_BITS)
    runs = (rows.column("block").to_numpy()[:, None].astype(np.uint64) * np.uint64(width) + np.arange(width, dtype=np.uint64)).reshape(-1)
    remainders = join("remainders", np.uint8).reshape(-1, REMAINDER_BYTES)
    padded = np.zeros((len(remainders), 8), np.uint8)
    padded[:, :REMAINDER_BYTES] = remainders
    values = padded.view(np.uint64).reshape(-1) | (np.repeat(runs, per_run) << np.uint64(64 - RUN_BITS))
    order = np.argsort(values, kind="stable")
    return values[order], order, join("counts", np.int64)
