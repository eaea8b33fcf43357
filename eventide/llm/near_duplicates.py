"""Near-duplicate documents by an LSH forest over word shingles, confirmed on full sets.

Every document becomes the set of its distinct word shingles. Documents with equal sets are
folded into one class. A forest of ``TREES`` prefix trees over MinHash values then proposes
partners: two classes are neighbours in a tree when their sorted signatures share at least
``DEPTH`` leading values. A crowded region of a tree is split by further values until it is
small enough for one task, so the depth adapts to each region.

Within a region, signatures estimate the similarity; classes that may lie above the threshold
are joined into candidate families, and each family's full sets are compared exactly, in
blocks of bounded size. A pair at a similarity of 0.8 shares no region with a probability below
1e-9 at the least depth and 1e-4 at the greatest, and falls below the estimate's margin with
one of about 1e-5. Copies of one set are never expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.joins import bounded_join
from eventide.llm.words import mix, shingles, words_of
from eventide.operators.components import connected_components
from eventide.session import save_intermediate

TREES, DEPTH, MAX_DEPTH = 32, 3, 6
MARGIN = 0.13  # four standard deviations of the similarity estimated from TREES * MAX_DEPTH values
REGION_LIMIT = 4000  # classes of one region that one task compares before the region is split deeper
BLOCK_SHINGLES, BLOCK_SETS = 1_500_000, 2000  # shingles and sets of a block; larger families are cut into blocks

_SEEDS = mix(np.arange(1, TREES * MAX_DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 85
) -> DataFrame:
    """One row per document: ``id, n_shingles, component_id, kept``.

    Two documents are linked when ``100 * intersection >= percent * union`` of their shingle
    sets. ``component_id`` is the smallest id reachable over links and ``kept`` marks that
    document. Null, empty and blank texts have no shingles and link with nothing; a text
    shorter than ``words`` words is one shingle. Repeated rows of one id with equal texts give
    equal rows. Other columns of ``docs`` are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = save_intermediate(
        texts.mapInArrow(lambda b: _sketch(b, words), "id long, n_shingles long, set_id binary, signature binary"),
        "shingle-sketches",
    )
    classes = sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("class"))
    classes = save_intermediate(classes, "shingle-classes")
    families = _families(sketches, classes, percent)
    links = _confirmed_links(texts, families, words, percent)
    components = connected_components(links)
    component_of = classes.join(components.withColumnRenamed("node", "class"), "class", "left").select(
        "set_id", F.coalesce("component", "class").alias("component_id")
    )
    return sketches.join(component_of, "set_id", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: 5-word shingles, similarity 0.85 and more."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def _document_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Slices of documents: the first one's position, all shingles, their bounds, and the distinct sorted sets."""
    for part in words_of(texts):
        grams, bounds = shingles(part.hashes, part.offsets, words)
        yield part.first, grams, bounds, [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    import xxhash

    for batch in batches:
        sizes, set_ids, signatures = [], [], []
        for _, grams, bounds, sets in _document_sets(batch.column(1), words):
            filled = np.flatnonzero(np.diff(bounds))
            values = np.zeros((len(sets), len(_SEEDS)), np.uint32)
            if len(filled):
                starts = bounds[filled]
                for k, seed in enumerate(_SEEDS):
                    values[filled, k] = np.minimum.reduceat(grams * seed, starts) >> np.uint64(32)
            sizes += [len(s) for s in sets]
            set_ids += [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            signatures += [v.tobytes() for v in values]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(set_ids, pa.binary()), pa.array(signatures, pa.binary())],
            ["id", "n_shingles", "set_id", "signature"],
        )


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), len(_SEEDS))


def _regions(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """For each class and tree, the region it falls into: a hash of the tree and the first ``depth`` values."""
    for batch in batches:
        values = _signatures(batch.column("signature")).reshape(-1, TREES, MAX_DEPTH).astype(np.uint64)
        region = np.broadcast_to(mix(np.arange(TREES, dtype=np.uint64) + np.uint64(depth << 8)), values.shape[:2])
        for d in range(depth):
            region = mix(region * np.uint64(31) + values[:, :, d])
        ids = np.repeat(batch.column("class").to_numpy(), TREES)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(region.reshape(-1).view(np.int64))], ["class", "region"])


def _families(sketches: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``class, family, n_shingles`` of the classes that some other class may be similar to."""
    signed = sketches.join(classes.select(F.col("class").alias("id")), "id", "left_semi").select(
        F.col("id").alias("class"), "n_shingles", "signature"
    ).dropDuplicates(["class"])
    signed = save_intermediate(signed, "class-signatures")
    placed, open_classes = None, signed
    for depth in range(DEPTH, MAX_DEPTH + 1):
        found = open_classes.select("class", "signature").mapInArrow(
            lambda b, d=depth: _regions(b, d), "class long, region long"
        )
        shared = found.groupBy("region").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        members = save_intermediate(found.join(shared, "region"), "forest-regions")
        last = depth == MAX_DEPTH
        fits = members if last else members.where(F.col("size") <= REGION_LIMIT)
        placed = fits if placed is None else placed.union(fits)
        crowded = members.where(F.col("size") > REGION_LIMIT).select("class").distinct()
        if last or crowded.isEmpty():
            break
        open_classes = signed.join(crowded, "class", "left_semi")
    # A region that stays crowded at the greatest depth is cut into blocks, and each pair of blocks compared.
    blocks = F.ceil(F.col("size") / REGION_LIMIT).cast("int")
    own = F.pmod(F.xxhash64("class"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    cut = placed.select("class", "region", own.alias("own"), other).select(
        "class", F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region")
    )
    rows = cut.join(signed, "class").repartition("region").sortWithinPartitions("region", "class")
    alike = rows.select("region", "class", "n_shingles", "signature").mapInArrow(
        lambda b: _alike(b, percent), "a long, b long"
    )
    families = connected_components(alike).select(F.col("node").alias("class"), F.col("component").alias("family"))
    return save_intermediate(families.join(signed.select("class", "n_shingles"), "class"), "families")


def _alike(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links that join the classes of each region whose estimated similarity may reach the threshold."""
    need = int((percent / 100 - MARGIN) * len(_SEEDS))

    def compare(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        region, ids, sizes = (rows.column(c).to_numpy() for c in ("region", "class", "n_shingles"))
        values = _signatures(rows.column("signature"))
        left, lag, label, links = np.arange(len(ids)), 1, np.arange(len(ids)), []
        while True:
            left = left[left + lag < len(ids)]
            left = left[region[left] == region[left + lag]]
            if not len(left):
                break
            right = left + lag
            small, large = np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
            close = (small * 100 >= large * percent) & (label[left] != label[right])
            a, b = left[close], right[close]
            alike = np.concatenate(
                [(values[a[i : i + 4096]] == values[b[i : i + 4096]]).sum(1) >= need for i in range(0, len(a), 4096)] or [np.zeros(0, bool)]
            )
            links += join(label, a[alike], b[alike])
            lag += 1
        chosen = np.array(links, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(ids[chosen[:, 0]]), pa.array(ids[chosen[:, 1]])], ["a", "b"])

    yield from map(compare, whole_groups(batches, "region"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key's rows are parted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.flatnonzero(keys == keys[-1])[0])
        if cut or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            done = pa.Table.from_batches([*held, batch.slice(0, cut)])
            if done.num_rows:
                yield done
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Unite the groups of ``a[k]`` and ``b[k]`` in ``label``; returns the pairs that were still apart."""
    apart, chosen = label[a] != label[b], []
    for x, y in zip(a[apart].tolist(), b[apart].tolist()):
        low, high = sorted((label[x], label[y]))
        if low != high:
            label[label == high] = low
            chosen.append((x, y))
    return chosen


def _confirmed_links(texts: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between classes whose full sets reach the threshold, enough to connect each component."""
    size = families.groupBy("family").agg(F.sum("n_shingles").alias("total"), F.count(F.lit(1)).alias("sets"))
    blocks = F.ceil(F.greatest(F.col("total") / BLOCK_SHINGLES, F.col("sets") / BLOCK_SETS)).cast("int")
    member = families.join(size, "family").select(F.col("class").alias("id"), "family", blocks.alias("blocks"))
    found = bounded_join(texts, member, "id").mapInArrow(
        lambda b: _sets(b, words), "class long, family long, blocks int, shingles binary"
    )
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tasks = found.select("class", "family", "shingles", own.alias("own"), other).select(
        F.xxhash64("family", F.least("own", "other"), F.greatest("own", "other")).alias("task"), "class", "shingles"
    )
    rows = tasks.repartition("task").sortWithinPartitions("task")
    return rows.mapInArrow(lambda b: _links(b, percent), "a long, b long")


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for part in _document_sets(batch.column("text"), words) for s in part[3]]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("family"), batch.column("blocks"), pa.array(sets, pa.binary())],
            ["class", "family", "blocks", "shingles"],
        )


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for rows in whole_groups(batches, "task"):
        task, ids = rows.column("task").to_numpy(), rows.column("class").to_numpy()
        sets = rows.column("shingles").to_pylist()
        edges = np.flatnonzero(np.diff(task)) + 1
        out = []
        for a, b in zip([0, *edges], [*edges, len(ids)]):
            if b - a > 1:
                out.append(ids[a:b][similar_links([np.frombuffer(s, np.uint64) for s in sets[a:b]], percent)])
        links = np.concatenate(out) if out else np.zeros((0, 2), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def similar_links(sets: list[np.ndarray], percent: int, width: int = 2048) -> np.ndarray:
    """Pairs of positions that connect all sets with ``100 * intersection >= percent * union``, without cycles.

    Shingles of a single set only add to its size; the shared ones form a 0/1 matrix, taken
    ``width`` columns at a time, whose product with itself counts every intersection.
    """
    sizes = np.array([len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    rank = np.cumsum(count > 1) - 1
    shared = count[column] > 1
    row, column = row[shared], rank[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [first, first + width])
        matrix = np.zeros((len(sets), width), np.float32)
        matrix[row[lo:hi], column[lo:hi] - first] = 1
        common += matrix @ matrix.T
    label, links = np.arange(len(sets)), []
    for k in range(len(sets) - 1):
        shared = common[k, k + 1 :].astype(np.int64)
        others = k + 1 + np.flatnonzero(100 * shared >= percent * (sizes[k] + sizes[k + 1 :] - shared))
        links += join(label, np.full(len(others), k), others)
    return np.array(links, np.int64).reshape(-1, 2)
