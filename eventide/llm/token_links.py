"""Links between the tokens that two tokenizers give for the same texts.

Both tokenizers see a space followed by the text. Byte offsets at which a token of each ends cut the
text into groups, the smallest parts that both spell whole. Inside a group every token of the one is
linked with every token of the other. The links of all documents together show which id of the second
vocabulary stands for an id of the first.

Groups come from the two lists of token ends. While tokens match one to one, the lists differ by a
constant shift of their indices, so stretches of doubling length are compared at that shift and skipped
when they are equal. Where they differ, the ends are merged step by step up to the next common one, which
gives the new shift.

Both tokenizers start anew at every space after another character, so each distinct stretch between such
places is encoded and aligned once for a whole slice of texts. How many documents hold a pair of ids is
counted over the whole corpus. The most frequent pairs, a bounded number, go to every task; documents meet
all other pairs by shuffle, where none is frequent enough to load one task.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.byte_level import byte_level_encoder, byte_level_vocabulary, flat_ids
from eventide.llm.joins import common_from
from eventide.llm.stretches import gather, stretches_of
from eventide.session import save_intermediate

COMMON_PAIRS = 500_000  # at most so many id pairs are sent to every task
SLICE_BYTES = 1 << 21  # aligned at once; a task's memory grows with it
LARGE_GROUP = 4096  # links above which a group's equal ids are counted instead of listed

SPACE_ONLY = np.zeros(256, bool)
SPACE_ONLY[32] = True


@dataclass
class Encoder:
    """One tokenizer: ``encode`` takes stretches that start with a space; ids index the token bytes."""

    encode: Callable[[list[str]], list[list[int]]]
    letters: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, encode, tokens: list[bytes]) -> Encoder:
        lengths = np.array([len(t) for t in tokens])
        return cls(encode, np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths)


@functools.lru_cache(maxsize=2)
def byte_level_tokens(description: str) -> Encoder:
    """Encoder for a byte-level tokenizer file; special tokens' strings count as plain text."""
    ranks, special = byte_level_vocabulary(description)
    tokens = [b""] * (1 + max(*ranks.values(), *special.values()))
    for token, number in ranks.items():
        tokens[number] = token
    return Encoder.of(byte_level_encoder(description, with_special=False), tokens)


@functools.lru_cache(maxsize=2)
def piece_tokens(model: bytes) -> Encoder:
    """Encoder for a SentencePiece model, which puts a space before each text itself."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    size = pieces.get_piece_size()
    tokens = [
        bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in range(size)
    ]
    space = [pieces.piece_to_id("▁")]
    # The model gives no token for an empty text, but one for a space at a text's end.
    return Encoder.of(lambda texts: [ids or space for ids in pieces.encode([t[1:] for t in texts], num_threads=1)], tokens)


def align(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie before the end of each group.

    ``a`` and ``b`` are the increasing byte ends of two token sequences over the same bytes.
    """
    i = j = 0
    found = []  # the first group's end on both sides, and how many one-to-one groups go on from there
    while i < len(a):
        start, size, grows = i, 1, True
        while size and i < len(a):
            if a[i : i + size] == b[j : j + size]:
                step = min(size, len(a) - i)
                i, j = i + step, j + step
                size = size * 2 if grows else size // 2
            else:
                size, grows = size // 2, False
        if i > start:
            found.append((start + 1, start + 1 + j - i, i - start))
        if i < len(a):
            while a[i] != b[j]:
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            i, j = i + 1, j + 1
            found.append((i, j, 1))
    ends_a, ends_b, n = np.array(found, np.int64).reshape(-1, 3).T
    return gather(ends_a, n), gather(ends_b, n)


@dataclass
class Links:
    """What each distinct stretch adds to a text that holds it; all False in ``whole`` for stretches not spelled exactly."""

    whole: np.ndarray
    counts: np.ndarray  # tokens of both sides, groups and links, one column each
    groups: pa.LargeStringArray
    pairs: np.ndarray
    times: np.ndarray
    bounds: np.ndarray


def _spelled(encoder: Encoder, ids: np.ndarray, sizes: np.ndarray, column: pa.LargeStringArray) -> np.ndarray:
    """Which texts the tokens spell byte for byte."""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[: len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)
    text = np.repeat(np.arange(len(sizes)), sizes)
    length = np.bincount(text, encoder.lengths[ids], len(sizes)).astype(np.int64)
    right = length == np.diff(offsets)
    ids = ids[right[text]]
    joined = encoder.letters[gather(encoder.offsets[ids], encoder.lengths[ids])]
    own = np.repeat(np.flatnonzero(right), length[right])
    right[own[joined != data[gather(offsets[:-1][right], length[right])]]] = False
    return right


def _pairs(ids_a: np.ndarray, ids_b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """For each group: its id pairs, how often each is linked, and where the group's pairs end."""
    n_a, n_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
    large = np.flatnonzero(n_a * n_b > LARGE_GROUP)
    listed = n_a * n_b
    listed[large] = 0
    group = np.repeat(np.arange(len(n_a)), listed)
    place = np.arange(len(group)) - np.repeat(np.cumsum(listed) - listed, listed)
    pairs = ids_a[(ends_a - n_a)[group] + place // n_b[group]].astype(np.int64) * width + ids_b[(ends_b - n_b)[group] + place % n_b[group]]
    times = np.ones(len(pairs), np.int64)
    for g in large:
        a, times_a = np.unique(ids_a[ends_a[g] - n_a[g] : ends_a[g]], return_counts=True)
        b, times_b = np.unique(ids_b[ends_b[g] - n_b[g] : ends_b[g]], return_counts=True)
        at = np.searchsorted(group, g)
        pairs = np.insert(pairs, at, (a[:, None].astype(np.int64) * width + b).ravel())
        times = np.insert(times, at, np.outer(times_a, times_b).ravel())
        group = np.insert(group, at, np.full(len(a) * len(b), g))
    return pairs, times, np.searchsorted(group, np.arange(len(n_a)), "right")


def _numbers(ids_a: np.ndarray, ids_b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[pa.Buffer, np.ndarray]:
    """``a1,a2|b1;`` for every group, written one after the other, and where each group's text ends."""
    ids = np.empty(len(ids_a) + len(ids_b), np.int64)
    after = np.zeros(len(ids), np.int8)
    group_a = np.repeat(np.arange(len(ends_a)), np.diff(ends_a, prepend=0))
    group_b = np.repeat(np.arange(len(ends_b)), np.diff(ends_b, prepend=0))
    ids[np.arange(len(ids_a)) + np.concatenate([[0], ends_b])[group_a]] = ids_a
    ids[np.arange(len(ids_b)) + ends_a[group_b]] = ids_b
    after[ends_a + np.concatenate([[0], ends_b])[:-1] - 1] = 1
    after[ends_a + ends_b - 1] = 2
    text = pc.binary_join_element_wise(
        pa.array(ids).cast(pa.large_string()), pa.array([",", "|", ";"], pa.large_string()).take(pa.array(after)), pa.scalar("", pa.large_string())
    )
    offsets = np.frombuffer(text.buffers()[1], np.int64)
    return text.buffers()[2], offsets[ends_a + ends_b]


def links_of(column: pa.LargeStringArray, first: Encoder, second: Encoder) -> Links:
    """Align the two tokenizers' tokens over every distinct stretch of ``column``."""
    texts = column.to_pylist()
    (ids_a, size_a), (ids_b, size_b) = flat_ids(first.encode, texts), flat_ids(second.encode, texts)
    whole = _spelled(first, ids_a, size_a, column) & _spelled(second, ids_b, size_b, column)
    ids_a, ids_b = ids_a[np.repeat(whole, size_a)], ids_b[np.repeat(whole, size_b)]
    size_a, size_b = size_a * whole, size_b * whole
    # Stretches lie one after the other, so one pass aligns them all, and each ends a group.
    ends_a, ends_b = align(np.cumsum(first.lengths[ids_a]).tolist(), np.cumsum(second.lengths[ids_b]).tolist())
    last = np.searchsorted(ends_a, np.cumsum(size_a), "right")
    pairs, times, pair_ends = _pairs(ids_a, ids_b, ends_a, ends_b, len(second.lengths))
    data, text_ends = _numbers(ids_a, ids_b, ends_a, ends_b)
    n_links = np.diff(np.concatenate([[0], np.cumsum(np.diff(ends_a, prepend=0) * np.diff(ends_b, prepend=0))])[last], prepend=0)
    text_bounds = np.concatenate([[0], np.concatenate([[0], text_ends])[last]])
    return Links(
        whole,
        np.stack([size_a, size_b, np.diff(last, prepend=0), n_links], 1),
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(text_bounds), data),
        pairs,
        times,
        np.concatenate([[0], np.concatenate([[0], pair_ends])[last]]),
    )


def _linked(batches: Iterator[pa.RecordBatch], first: Encoder, second: Encoder, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), pc.fill_null(texts.cast(pa.large_string()), ""), pa.scalar("", pa.large_string()))
        for part in stretches_of(spaced, SPACE_ONLY, SLICE_BYTES):
            n = len(part.bounds) - 1
            links = links_of(part.distinct, first, second)
            text = np.repeat(np.arange(n), np.diff(part.bounds))
            own = texts.slice(part.first, n)
            kept = pc.fill_null(pc.not_equal(own, ""), False).to_numpy(zero_copy_only=False) & (np.bincount(text, ~links.whole[part.which], n) == 0)
            which, text = part.which[kept[text]], text[kept[text]]
            bounds = np.searchsorted(text, np.arange(n + 1))
            sums = [np.bincount(text, links.counts[which, k], n).astype(np.int64) for k in range(4)]
            pairs, times, ends = _per_text(links, which, text, n, len(first.lengths) * len(second.lengths))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").slice(part.first, n),
                    batch.column("id").slice(part.first, n),
                    *map(pa.array, sums),
                    pa.array(_digests(links.groups, which, bounds)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pairs).cast(schema.field("pairs").type.value_type)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(times).cast(pa.int32())),
                ],
                schema.names,
            )


def _per_text(links: Links, which: np.ndarray, text: np.ndarray, n: int, product: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of every text, how often each is linked in it, and the texts' bounds."""
    held, repeats = np.unique(text * len(links.whole) + which, return_counts=True)
    text, which = np.divmod(held, max(len(links.whole), 1))
    sizes = np.diff(links.bounds)[which]
    at = gather(links.bounds[which], sizes)
    pairs, times, text = links.pairs[at], links.times[at] * np.repeat(repeats, sizes), np.repeat(text, sizes)
    keys = text * product + pairs
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    fresh = np.flatnonzero(np.diff(keys, prepend=-1))
    text, pairs = np.divmod(keys[fresh], product)
    return pairs, np.add.reduceat(times, fresh) if len(fresh) else times, np.searchsorted(text, np.arange(n + 1))


def _digests(groups: pa.LargeStringArray, which: np.ndarray, bounds: np.ndarray) -> list[str]:
    written = groups.take(pa.array(which))
    offsets = np.frombuffer(written.buffers()[1], np.int64)[bounds] if len(which) else bounds
    data = memoryview(written.buffers()[2] or b"")
    return [hashlib.sha256(data[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(offsets.tolist(), offsets[1:].tolist())]


def link_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row, id, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times`` of every row, saved as a table.

    ``pairs`` holds the distinct linked id pairs of the text, each as first id times the second vocabulary's
    size plus second id, and ``times`` how often each is linked. ``groups_sha256`` is the digest of the groups
    written as ``a1,a2|b1;a3|b2,b3``. A text that is null or empty, or that one of the tokenizers does not
    spell exactly, has no tokens: counts are 0, the digest is an empty string. Repeated rows stay separate;
    other columns are ignored.
    """
    with open(byte_level_path, encoding="utf-8") as file:
        description = file.read()
    with open(piece_path, "rb") as file:
        model = file.read()
    # Vocabulary files have a fixed size, so every task may hold them.
    shared = docs.sparkSession.sparkContext.broadcast((description, model))
    product = len(byte_level_tokens(description).lengths) * len(piece_tokens(model).lengths)
    number = "int" if product < 2**31 else "long"
    kept = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    names = ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
    kinds = ["long", kept.schema["id"].dataType.simpleString(), *["long"] * 4, "string", f"array<{number}>", "array<int>"]
    arrow = pa.schema([(name, pa.list_(pa.int32() if number == "int" else pa.int64()) if name == "pairs" else pa.null()) for name in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        description, model = shared.value
        return _linked(batches, byte_level_tokens(description), piece_tokens(model), arrow)

    return save_intermediate(kept.mapInArrow(run, ", ".join(map(" ".join, zip(names, kinds)))), "token-links")


def pair_counts(linked: DataFrame, second_size: int) -> DataFrame:
    """``pair, n, best``: in how many texts each pair is linked, and whether no other pair of its first id is in more."""
    counts = save_intermediate(linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "pair-counts")
    keyed = counts.withColumn("a", F.floor(F.col("pair") / second_size).cast("int"))
    # One row for each id of the first vocabulary, which has a fixed size.
    highest = keyed.groupBy("a").agg(F.max("n").alias("highest"))
    return keyed.join(F.broadcast(highest), "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def token_link_counts(linked: DataFrame, second_size: int, common: int = COMMON_PAIRS) -> DataFrame:
    """``linked`` without its lists, and with ``n_best`` and ``count_sum``.

    A pair counts as often as there are texts that hold it. ``count_sum`` adds that over all links of
    the text; ``n_best`` is how many of them have the highest count of their first id, ties included.
    """
    counts = save_intermediate(pair_counts(linked, second_size), "pair-ranks")
    least = common_from(counts, common)
    links = linked.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("row", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times"))
    met = links.join(F.broadcast(counts.where(F.col("n") >= least)), "pair", "left")
    rare = met.where(F.col("n").isNull()).select("row", "pair", "times").join(counts.where(F.col("n") < least), "pair")
    sums = None
    for part in (met.where(F.col("n").isNotNull()), rare):
        part = part.groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum")
        )
        sums = part if sums is None else sums.union(part)
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return linked.drop("pairs", "times").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])


def token_links_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token groups and links of the ``documents`` table; the tokenizer files' folder defaults to TOKENIZER_DIR."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    model = os.path.join(tokenizers, "piece_bpe_32k.model")
    linked = link_tokens(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(tokenizers, "byte_bpe_50k.json"), model)
    with open(model, "rb") as file:
        second_size = len(piece_tokens(file.read()).lengths)
    return token_link_counts(linked, second_size).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
