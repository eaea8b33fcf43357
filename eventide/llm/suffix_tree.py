"""Scores of texts under a probabilistic suffix tree learnt from the corpus.

The base model draws every token on its own, by its smoothed frequency in the training corpus. The
suffix tree adds context: a word's probability depends on the longest run of words before it that
the tree holds. A start mark before each text and an end after it belong to these runs.

Contexts grow one word at a time, for as long as any can. A context seen ``LEAST`` times is kept
when its next-word distribution diverges from that of its own suffix; next words it has seen only
once fall back to that suffix. These limits are counts, so the tree grows with the corpus.

What a word gains by its contexts is a sum of two kinds of terms: one for each context kept, and one
for each context with its next word. Both belong to runs of words, so the tree is a table from the
hash of a run to its term, and a text's score is the sum over its runs. The tree holds a run only if it
holds the run without its first word, so longer runs are tried only where the shorter one was found.
Tasks hold the terms of the most frequent runs, and a filter of bounded size that passes every run of
the tree; the terms of all other runs are joined by shuffle. Runs are shuffled in packed parts, equal
shares of all hashes, whose number grows with the corpus.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.joins import bounded_join, common_from
from eventide.llm.words import mix, words_of
from eventide.session import discard, dropping_shuffle_files, save_intermediate

COMMON_RUNS = 500_000  # most frequent runs whose terms every task holds
PART_WORDS = 2_000_000  # words of the corpus for each part of the runs that is handled at once
TEXT_TURNS, RUN_TURNS = 3, 2  # texts are scored in so many turns; in each, their runs meet the tree's in so many
MOST_TASKS = 10_000  # beyond that, a task handles several parts, one after the other
LEAST = 10  # times a context must be seen
DIVERGENCE = 3.0  # least gain of a context over its suffix, in nats for each next word it holds
DISCOUNT = 0.75
START_HASH, END_HASH = np.int64(-2), np.int64(-1)  # stand for the start and the end of a text among the words
FILTER_BITS = 21  # the filter has at most 2 ** 21 words of 64 bits; beyond that it passes more runs in vain
BATCH_WORDS = 2_000_000
SLICE_RUNS = 500_000  # runs to look up that a task gathers before it passes them on
SLICE_SUMS = pa.schema([("slice", pa.int64()), ("place", pa.binary()), ("n", pa.binary()), ("base", pa.binary()), ("gain", pa.binary())])


def find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``values`` in the sorted ``table``, and which of them are there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def joined(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The hash of a run of words, from those of the run without its last and without its first word."""
    return mix(before.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + after.view(np.uint64) + np.uint64(1)).view(np.int64)


def sequences(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of texts: word hashes with each text's start and end, each word's place in its text, and the texts' bounds."""
    for part in words_of(texts):
        lengths = np.diff(part.offsets) + 2
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)
        words = np.empty(bounds[-1], np.int64)
        words[bounds[:-1]], words[bounds[1:] - 1] = START_HASH, END_HASH
        words[(place > 0) & (place < np.repeat(lengths, lengths) - 1)] = part.hashes.view(np.int64)
        yield words, place, bounds


def runs(words: np.ndarray, place: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For lengths 1 to ``length``: the hash of the run that ends at each position, and the positions that have one."""
    at, last = np.arange(len(words)), words
    for size in range(1, length + 1):
        yield last, at
        last = np.concatenate([last[:1], joined(last[:-1], last[1:])])
        at = at[place[at] >= size]


def run_filter(keys: DataFrame) -> np.ndarray:
    """A bit table of bounded size that has two bits, in one word, for every hash in the only column of ``keys``."""
    name = keys.columns[0]
    size = min(max(keys.count().bit_length() - 1, 4), FILTER_BITS)
    bits = keys.select(
        F.shiftrightunsigned(name, 64 - size).alias("at"),
        F.expr(f"shiftleft(1L, cast({name} & 63 as int)) | shiftleft(1L, cast(shiftright({name}, 6) & 63 as int))").alias("bit"),
    )
    with dropping_shuffle_files(keys.sparkSession):
        found = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << size, np.int64)
    table[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return table.view(np.uint64)


def passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    keys = keys.view(np.uint64)
    found = table[keys >> np.uint64(65 - len(table).bit_length())]
    return (found >> (keys & np.uint64(63)) & (found >> (keys >> np.uint64(6) & np.uint64(63))) & np.uint64(1)).astype(bool)


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the distinct words of the texts, summed in the task as far as memory allows."""
    held, words, ends = [], 0, 0

    def summed() -> pa.RecordBatch:
        hashes = np.concatenate(held)
        held.clear()
        values, counts = np.unique(hashes, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["word", "n"])

    for batch in batches:
        ends += batch.num_rows
        for part in words_of(batch.column("text")):
            held.append(part.hashes)
            words += len(held[-1])
            if words > BATCH_WORDS:
                yield summed()
                words = 0
    if held:
        yield summed()
    if ends:
        yield pa.RecordBatch.from_arrays([pa.array([END_HASH]), pa.array([ends])], ["word", "n"])


def parts_of(run: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal shares of all hashes each run belongs to."""
    return ((run.view(np.uint64) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def part_of(run: str, parts: int) -> Column:
    return F.shiftright(F.shiftrightunsigned(run, 32) * F.lit(parts).cast("long"), 32).cast("int")


def packed(part: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """``columns``, ordered by ``part``, as one row for each part: the part and the bytes of its values."""
    first = np.flatnonzero(np.diff(part, prepend=-1))
    ends = np.append(first, len(part))
    cells = [pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((ends * c.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(c))]) for c in columns]
    return [pa.array(part[first].astype(np.int32)), *cells]


def unpacked(cells: pa.ChunkedArray | pa.Array | list[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(cells if isinstance(cells, list) else cells.to_pylist()), kind)


def _next_counts(batches: Iterator[pa.RecordBatch], wanted: tuple[np.ndarray, np.ndarray], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Counts of the words after each context of ``length`` words, one row for each part of the runs.

    ``lower`` is the run of the same length that ends with the next word. Both must pass their filters.
    """
    held, size = [], 0

    def summed() -> pa.RecordBatch:
        context, lower = (np.concatenate(c) for c in zip(*held))
        held.clear()
        run, first, counts = np.unique(joined(context, lower).view(np.uint64), return_index=True, return_counts=True)
        cells = packed(parts_of(run, parts), context[first], lower[first], counts.astype(np.int32))
        return pa.RecordBatch.from_arrays(cells, ["part", "context", "lower", "n"])

    for batch in batches:
        for words, place, _ in sequences(batch.column("text")):
            for last, _ in runs(words, place, length):
                pass
            at = np.flatnonzero(place >= length)
            at = at[passes(wanted[0], last[at - 1])]
            at = at[passes(wanted[1], last[at])]
            held.append((last[at - 1], last[at]))
            size += len(at)
            if size > BATCH_WORDS:
                yield summed()
                size = 0
    if held:
        yield summed()


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``context, lower, run, n`` of the runs that all tasks together counted more than once; rows come part by part."""
    held, current = [], None

    def summed() -> pa.RecordBatch:
        context, lower, n = (unpacked(list(c), kind) for c, kind in zip(zip(*held), (np.int64, np.int64, np.int32)))
        held.clear()
        run = joined(context, lower)
        order = np.argsort(run)
        first = np.flatnonzero(np.diff(run[order], prepend=run[order[0]] - 1)) if len(run) else order
        n = np.add.reduceat(n[order].astype(np.int64), first) if len(run) else n.astype(np.int64)
        first = order[first][n > 1]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (context[first], lower[first], run[first], n[n > 1])], ["context", "lower", "run", "n"])

    for batch in batches:
        for part, *cells in zip(*(c.to_pylist() for c in batch.columns)):
            if part != current and held:
                yield summed()
            current = part
            held.append(cells)
    if held:
        yield summed()


def grow_tree(training: DataFrame, counts: DataFrame, norm: float, parts: int) -> tuple[list[DataFrame], int]:
    """The tree's terms as tables ``run, n, gain``, and the length of its longest runs."""
    spark, terms, length = training.sparkSession, [], 0
    lower = counts.where("n > 1").select(F.col("word").alias("lower"), ((F.col("n") + 0.5) / F.lit(float(10**norm))).alias("p"))
    start = F.when(F.col("word") == int(END_HASH), int(START_HASH)).otherwise(F.col("word"))
    candidates = counts.where(F.col("n") >= LEAST).select(start.alias("context"), F.col("n").alias("total"))
    tasks = min(parts, MOST_TASKS)
    while not candidates.isEmpty():
        length += 1
        wanted = spark.sparkContext.broadcast((run_filter(candidates.select("context")), run_filter(lower.select("lower"))))
        counted = training.mapInArrow(lambda b, w=wanted, k=length: _next_counts(b, w.value, k, parts), "part int, context binary, lower binary, n binary")
        counted = counted.repartitionById(tasks, F.col("part") % tasks).sortWithinPartitions("part")
        counted = save_intermediate(counted.mapInArrow(_repeated, "context long, lower long, run long, n long"), "repeated-runs")
        wanted.destroy()
        # A word seen twice after a context was seen as often after the context's suffix, so it has a probability there.
        small, large = sorted((counted, lower), key=DataFrame.count)
        followed = save_intermediate(bounded_join(large, small, "lower").select("context", "lower", "run", "n", "p"), "next-words")
        discard(counted)
        sums = followed.groupBy("context").agg(
            F.sum("n").alias("seen"),
            F.count(F.lit(1)).alias("held"),
            F.sum("p").alias("suffix"),
            F.sum(F.col("n") * F.log((F.col("n") - DISCOUNT) / F.col("p"))).alias("fit"),
        )
        left = (F.col("total") - F.col("seen") + DISCOUNT * F.col("held")) / F.col("total")
        backoff = F.log(left / F.greatest(1 - F.col("suffix"), F.lit(1e-12)))
        gain = F.col("fit") - F.col("seen") * F.log("total") + (F.col("total") - F.col("seen")) * F.col("backoff")
        kept = save_intermediate(
            sums.join(candidates, "context").withColumn("backoff", backoff).where(gain >= DIVERGENCE * F.col("held")).select("context", "total", "backoff"),
            "contexts",
        )
        own = (F.col("n") - DISCOUNT) / F.col("total")
        entries = save_intermediate(
            bounded_join(followed, kept, "context").select("run", "n", own.alias("own"), ((F.log(own / F.col("p")) - F.col("backoff")) / np.log(10)).alias("gain")),
            "tree-entries",
        )
        terms += [kept.select(F.col("context").alias("run"), F.col("total").alias("n"), (F.col("backoff") / np.log(10)).alias("gain")), entries.select("run", "n", "gain")]
        lower = entries.select(F.col("run").alias("lower"), F.col("own").alias("p"))
        # A run seen often enough is a context one word longer, if its own suffix was kept.
        longer = bounded_join(followed.where(F.col("n") >= LEAST), kept.select(F.col("context").alias("lower")), "lower", "left_semi")
        done, candidates = candidates, save_intermediate(longer.select(F.col("run").alias("context"), F.col("n").alias("total")), "longer-contexts")
        discard(followed, done)
    return terms, length + 1


def _sums(
    batches: Iterator[pa.RecordBatch], common: tuple[np.ndarray, ...], held: np.ndarray, length: int, parts: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Per text: its tokens and the summed terms of its common runs.

    The hashes of all other runs that pass the filter go with the first text of each slice, one entry for each part
    of the runs, with the places in the slice of the texts they come from.
    """
    keys, base, gain = common
    slices = itertools.count(TaskContext.get().partitionId() << 32)

    def rows(batch: pa.RecordBatch, texts: list[tuple[np.ndarray, ...]], others: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        n_tokens, sums = (np.concatenate(c, -1) for c in zip(*texts))
        text, run = (np.concatenate(c) for c in zip(*others)) if others else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        part = parts_of(run, parts)
        order = np.argsort(part, kind="stable")
        part, text = part[order], text[order]
        # Places are kept as steps from one to the next, which compress well.
        steps = np.where(np.diff(part, prepend=-1) > 0, text, np.diff(text, prepend=0)).astype(np.int32)
        lookups = pa.StructArray.from_arrays(packed(part, run[order], steps), ["part", "runs", "places"])
        ends = np.full(len(n_tokens) + 1, len(lookups), np.int32)
        ends[0] = 0
        columns = [
            batch.column("id"), batch.column("training"), pa.array(np.full(len(n_tokens), next(slices))), pa.array(np.arange(len(n_tokens), dtype=np.int32)),
            pa.array(n_tokens), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]), pa.ListArray.from_arrays(pa.array(ends), lookups),
        ]
        return pa.RecordBatch.from_arrays(columns, schema.names)

    for batch in batches:
        texts, others, first, done, size = [], [], 0, 0, 0
        for words, place, bounds in sequences(batch.column("text")):
            n = len(bounds) - 1
            text, sums = np.repeat(np.arange(n), np.diff(bounds)), np.zeros((3, n))
            at, last = np.arange(len(words)), words
            for k in range(length):
                if k:
                    last = np.concatenate([last[:1], joined(last[:-1], last[1:])])
                # The tree holds a run only if it holds the run without its first word.
                at = at[place[at] >= k]
                at = at[passes(held, last[at])]
                entry, here = find(keys, last[at])
                entry, own = entry[here], text[at[here]]
                for sum_, values in zip(sums, (base > 0, base, gain)):
                    sum_ += np.bincount(own, values[entry], n)
                rest = at[~here]
                others.append((text[rest] + done - first, last[rest]))
                size += len(rest)
            texts.append((np.diff(bounds) - 1, sums))
            done += n
            if size > SLICE_RUNS or done == batch.num_rows:
                yield rows(batch.slice(first, done - first), texts, others)
                texts, others, first, size = [], [], done, 0


def _looked_up(lookups: pa.Table, terms: pa.Table) -> pa.Table:
    """For each slice: the summed terms of one part's runs, with the places of their texts."""
    run = terms.column("run").to_numpy()
    order = np.argsort(run)
    run = run[order]
    first = np.flatnonzero(np.diff(run, prepend=run[0] - 1)) if len(run) else order
    values = [np.add.reduceat(terms.column(c).to_numpy()[order], first) if len(run) else np.zeros(0) for c in ("base", "gain")]
    run = run[first]
    out = []
    for slice_, runs_, places in zip(*(lookups.column(c) for c in ("slice", "runs", "places"))):
        # The runs are read where they lie, as a part's can take much of a task's memory.
        entry, here = find(run, np.frombuffer(runs_.as_buffer(), np.int64))
        place, own = np.unique(np.cumsum(np.frombuffer(places.as_buffer(), np.int32), dtype=np.int32)[here], return_inverse=True)
        sums = [np.bincount(own, v[entry[here]], len(place)) for v in (values[0] > 0, *values)]
        out.append((slice_.as_py(), place.tobytes(), *(s.tobytes() for s in sums)))
    return pa.table(dict(zip(SLICE_SUMS.names, zip(*out))), SLICE_SUMS) if out else SLICE_SUMS.empty_table()


def _per_text(sums: pa.Table) -> pa.Table:
    """The sums of all parts for each text of one slice."""
    places = unpacked(sums.column("place"), np.int32)
    place, own = np.unique(places, return_inverse=True)
    # Without any values, the sums would be integers.
    values = [np.bincount(own, unpacked(sums.column(c), np.float64), len(place)).astype(np.float64) for c in ("n", "base", "gain")]
    return pa.table(
        [np.full(len(place), sums.column("slice")[0].as_py()), place, values[0].astype(np.int64), *values[1:]],
        ["slice", "place", "n_rest", "rest_base", "rest_gain"],
    )


def shares(table: DataFrame, by: Column, turns: int) -> list[DataFrame]:
    """``table`` in ``turns`` shares, by the remainders of ``by``."""
    return [table.where(F.pmod(by, F.lit(turns)) == turn) for turn in range(turns)] if turns > 1 else [table]


def score_texts(
    docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", common_runs: int = COMMON_RUNS
) -> DataFrame:
    """``id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every document.

    ``training`` says which rows of ``docs`` the models learn from. Tokens are the words, A-Z
    lower-cased, and one end per text; a null or blank text is an end alone. Both scores are log10
    probabilities of the whole text. Rows with equal ids stay separate; other columns are ignored. Every
    task holds the terms of at most ``common_runs`` runs, the most frequent; the others are joined by shuffle.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text_col).cast("string").alias("text"))
    learnt = texts.where("training").select("text")
    counts = save_intermediate(learnt.mapInArrow(word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    norm = float(np.log10(tokens + 0.5 * (distinct + 1)))
    parts = tokens // PART_WORDS + 1
    grown, length = grow_tree(learnt, counts, norm, parts)

    # Base terms are relative to a word never seen.
    terms = counts.select(F.col("word").alias("run"), "n", F.log10(2 * F.col("n") + 1).alias("base"), F.lit(0.0).alias("gain"))
    for part in grown:
        terms = terms.union(part.select("run", "n", F.lit(0.0), "gain"))
    least = common_from(terms, common_runs)
    spark = docs.sparkSession
    with dropping_shuffle_files(spark):
        often = terms.where(F.col("n") >= least).groupBy("run").agg(F.sum("base").alias("base"), F.sum("gain").alias("gain")).toArrow().sort_by("run")
    shared = spark.sparkContext.broadcast((tuple(c.to_numpy() for c in often.columns), run_filter(terms.select("run"))))
    id_type = texts.schema["id"].dataType.simpleString()
    names = ["id", "training", "slice", "place", "n_tokens", "n_common", "base", "gain", "rest"]
    kinds = [id_type, "boolean", "long", "int", "long", "long", "double", "double", "array<struct<part: int, runs: binary, places: binary>>"]
    schema = pa.schema([(name, pa.null()) for name in names])
    columns = ", ".join(map(" ".join, zip(names, kinds)))
    rare = terms.where(F.col("n") < least).select(part_of("run", parts).alias("part"), "run", "base", "gain")
    scored = []
    # One share of the texts after the other, so that only that share's runs lie on disk, and only a part of them twice.
    for texts_ in shares(texts, F.xxhash64("id"), min(TEXT_TURNS, parts)):
        summed = save_intermediate(texts_.mapInArrow(lambda b: _sums(b, *shared.value, length, parts, schema), columns), "text-sums")
        lookups = summed.where(F.size("rest") > 0).select("slice", F.inline("rest"))
        turns = min(RUN_TURNS, parts)
        found = [
            save_intermediate(
                runs_.groupBy("part").cogroup(terms_.groupBy("part")).applyInArrow(_looked_up, "slice long, place binary, n binary, base binary, gain binary"),
                "slice-sums",
            )
            for runs_, terms_ in zip(shares(lookups, F.col("part"), turns), shares(rare, F.col("part"), turns))
        ]
        rest = reduce(DataFrame.union, found).groupBy("slice").applyInArrow(_per_text, "slice long, place int, n_rest long, rest_base double, rest_gain double")
        scored.append(save_intermediate(summed.drop("rest").join(rest, ["slice", "place"], "left").drop("slice", "place"), "text-scores"))
        discard(summed, *found)
    shared.destroy()
    unseen = F.col("n_tokens") * F.lit(float(np.log10(0.5)) - norm)
    base = unseen + F.col("base") + F.coalesce("rest_base", F.lit(0.0))
    return reduce(DataFrame.union, scored).select(
        F.col("id").alias(id_col),
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rest", F.lit(0))).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("gain") + F.coalesce("rest_gain", F.lit(0.0))).alias("score"),
    )


def score_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the ``documents`` table, learnt from the four fifths whose id's CRC-32 leaves another remainder than 1."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 != 1)
