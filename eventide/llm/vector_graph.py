"""Near-duplicate vectors by a robust-pruned flat graph, verified in double precision.

Vectors are compared only within their label. Equal vectors are folded into one. Labels with many
vectors are cut into overlapping shards around pivots. Each shard builds a graph in which a vector
keeps its nearest neighbours unless one of them is nearer to another neighbour already kept. The
adjacency lists of a vector's shards are united, and every vector then searches the graph: greedily
from the shard's medoid, with a list of best finds that widens while it is full of vectors within
range. What the search links is verified, and counted, by exact cosines.

Recall is audited against a scan of all vectors for a sample of queries. Below the target, as where
pivots cannot separate a dense group, all vectors of each label are compared in pairs of blocks.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.near_duplicates import join
from eventide.operators.components import connected_components
from eventide.session import save_intermediate

SHARD = 3000  # vectors of a shard above which it is cut again
PIVOTS, CUTS = 16, 8  # most pivots of one cut, and most cuts
DEGREE, SLACK, WIDTH = 16, 1.2, 24  # neighbours kept, pruning slack, and least length of a search list
AUDIT_ROWS, RECALL = 200, 0.9

log = logging.getLogger(__name__)


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """One row per vector: ``id, n_links, component_id, kept``.

    Two vectors are linked when their labels are equal and their cosine reaches ``cosine``; ``n_links``
    counts the other vectors linked directly, ``component_id`` is the least id reachable. Vectors that
    are null, zero or hold a null or non-finite component, and vectors without a label, link with
    nothing. Ids must be unique; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    known = rows.where(F.col("label").isNotNull() & usable)
    member = save_intermediate(known.select("id", F.xxhash64("label").alias("label"), F.xxhash64("label", "vector").alias("bucket"), "vector"), "vectors")
    classes = save_intermediate(
        member.groupBy("label", "bucket", "vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), "vector-classes"
    )
    found = save_intermediate(_linked(classes, cosine, overlap=2, width=WIDTH), "vector-links")
    recall = audit(classes, found, cosine)
    log.info("recall of the vector graph: %.4f", recall)
    if recall < RECALL:
        found = save_intermediate(_all_links(classes, cosine), "vector-links")
    own = found.where("other is null").groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    nodes = classes.join(own, "node", "left").join(components, "node", "left").select(
        "label", "bucket", "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    linked = member.join(nodes, ["label", "bucket", "vector"]).select("id", "n_links", "component_id")
    return rows.select("id").join(linked, "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )


def near_duplicate_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table, at a cosine of 0.98 and more within a label."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def _shards(classes: DataFrame, overlap: int) -> DataFrame:
    """``node, shard, vector, copies``: each label, cut around pivots until its parts are small enough."""
    whole, open_rows = None, classes.select("node", F.col("label").alias("shard"), "vector", "copies")
    for cut in range(CUTS + 1):
        sizes = open_rows.groupBy("shard").agg(F.count(F.lit(1)).alias("size"))
        sized = save_intermediate(open_rows.join(sizes, "shard"), "vector-shards")
        done = sized.where(F.col("size") <= SHARD) if cut < CUTS else sized
        whole = done.drop("size") if whole is None else whole.union(done.drop("size"))
        large = sized.where(F.col("size") > SHARD)
        if cut == CUTS or large.isEmpty():
            return save_intermediate(whole.dropDuplicates(["node", "shard"]), "vector-shards")
        place = F.row_number().over(Window.partitionBy("shard").orderBy(F.xxhash64("node", F.lit(cut))))
        pivots = large.withColumn("place", place).where(F.col("place") <= F.least(F.lit(PIVOTS), F.ceil(2 * F.col("size") / SHARD) + 1))
        pivots = pivots.groupBy("shard").agg(F.collect_list("vector").alias("pivots"))
        schema = "node long, shard long, vector array<double>, copies long"
        open_rows = large.drop("size").join(pivots, "shard").mapInPandas(lambda b, c=cut: _assign(b, overlap, c), schema)


def _assign(batches: Iterator[pd.DataFrame], overlap: int, cut: int) -> Iterator[pd.DataFrame]:
    """Put every vector into the shards of its nearest pivots."""
    for rows in batches:
        for shard, own in rows.groupby("shard"):
            nearest = np.argsort(-unit(own.vector) @ unit(own.pivots.iloc[0]).T, axis=1)[:, :overlap]
            for k in range(nearest.shape[1]):
                parts = [hash((int(shard), cut, int(p))) for p in nearest[:, k]]
                yield own[["node", "vector", "copies"]].assign(shard=parts)[["node", "shard", "vector", "copies"]]


def unit(vectors) -> np.ndarray:
    values = np.stack([np.asarray(v, np.float64) for v in vectors])
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _linked(classes: DataFrame, cosine: float, overlap: int, width: int) -> DataFrame:
    """Rows ``node, links`` (linked vectors found in one shard) and ``node, other`` (links that connect components)."""
    shards = _shards(classes, overlap)
    edges = shards.groupBy("shard").applyInPandas(_build, "node long, neighbours array<long>")
    union = edges.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    homes = shards.groupBy("node").agg(F.sort_array(F.collect_set("shard")).alias("homes"))
    graph = shards.join(union, "node").join(homes, "node")
    return graph.groupBy("shard").applyInPandas(lambda rows: _search_shard(rows, cosine, width), "node long, links long, other long")


def _all_links(classes: DataFrame, cosine: float) -> DataFrame:
    """The rows of ``_linked``, from comparing every two vectors of a label."""
    sizes = classes.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / SHARD).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    cut = classes.join(sizes, "label").select("label", "node", "vector", "copies", own.alias("own"), other)
    tasks = cut.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    return tasks.groupBy("label", "low", "high").applyInPandas(lambda rows: _compare_blocks(rows, cosine), "node long, links long, other long")


def _compare_blocks(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Count and join the links between two blocks, or within one."""
    vectors, ids, copies, block = unit(rows.vector), rows.node.to_numpy(), rows.copies.to_numpy(), rows.own.to_numpy()
    within, label = rows.low.iloc[0] == rows.high.iloc[0], np.arange(len(ids))
    links, ends = np.zeros(len(ids), np.int64), []
    for first in range(0, len(ids), 256):
        part = np.arange(first, min(first + 256, len(ids)))
        close = vectors[part] @ vectors.T >= cosine
        close &= part[:, None] != np.arange(len(ids)) if within else block[part][:, None] != block
        links[part] = close @ copies
        a, b = np.nonzero(close)
        ends += join(label, part[a], b)
    joined = ids[np.array(ends, np.int64).reshape(-1, 2)]
    counted = pd.DataFrame({"node": ids, "links": links, "other": None})
    return pd.concat([counted, pd.DataFrame({"node": joined[:, 0], "links": None, "other": joined[:, 1]})]).astype("Int64")


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    """The pruned adjacency lists of one shard."""
    vectors, ids = unit(rows.vector).astype(np.float32), rows.node.to_numpy()
    return pd.DataFrame({"node": ids, "neighbours": [ids[n] for n in pruned_neighbours(vectors)]})


def pruned_neighbours(vectors: np.ndarray) -> list[np.ndarray]:
    """Up to DEGREE neighbours of each unit vector, nearest first, none much nearer to one already kept."""
    out, pool = [], min(len(vectors) - 1, 4 * DEGREE)
    random = np.random.default_rng(len(vectors))
    for first in range(0, len(vectors), 512):
        near = vectors[first : first + 512] @ vectors.T
        near[np.arange(len(near)), first + np.arange(len(near))] = -2
        for row in near:
            if not pool:
                out.append(np.zeros(0, np.int64))
                continue
            # Some distant vectors among the candidates give the graph its long links.
            best = np.argpartition(-row, pool - 1)[:pool]
            best = np.unique(np.append(best, random.integers(0, len(vectors), 2 * DEGREE)))
            best = best[row[best] > -2]
            best = best[np.argsort(-row[best])]
            apart = np.sqrt(np.maximum(2 - 2 * (vectors[best] @ vectors[best].T), 0))
            away = np.sqrt(np.maximum(2 - 2 * row[best], 0))
            kept, free = [], np.ones(len(best), bool)
            for k in range(len(best)):
                if free[k] and len(kept) < DEGREE:
                    kept.append(k)
                    free &= SLACK * apart[k] > away
            out.append(best[kept])
    return out


def search(vectors: np.ndarray, neighbours: np.ndarray, start: int, cosine: float, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (query, found) within range, for every vector as a query, in blocks.

    ``neighbours`` is (vector, degree), padded with -1. All queries of a block take a step at a time: they
    expand their best find not yet expanded. A list whose last place is still within range is too short,
    and its query goes on with a longer one.
    """
    waiting = np.arange(len(vectors))
    while len(waiting):
        width = min(width, len(vectors))
        longer = []
        block = max(1, (1 << 21) // (neighbours.shape[1] * vectors.shape[1] + 16 * width))
        for first in range(0, len(waiting), block):
            queries = waiting[first : first + block]
            own, target = np.arange(len(queries)), vectors[queries]
            found = np.full((len(queries), width), -1)
            score = np.full((len(queries), width), -2.0, np.float32)
            spent = np.ones((len(queries), width), bool)
            found[:, 0], score[:, 0], spent[:, 0] = start, target @ vectors[start], False
            while True:
                pick = np.argmax(np.where(spent, -3.0, score), 1)
                active = ~spent[own, pick]
                if not active.any():
                    break
                at = own[active]
                spent[at, pick[active]] = True
                new = neighbours[found[at, pick[active]]]
                near = np.einsum("qd,qkd->qk", target[at], vectors[new])
                near[(new < 0) | (new[:, :, None] == found[at][:, None, :]).any(2)] = -2
                ids, scores = np.concatenate([found[at], new], 1), np.concatenate([score[at], near], 1)
                done = np.concatenate([spent[at], near == -2], 1)
                best = np.argsort(-scores, 1, kind="stable")[:, :width]
                found[at], score[at], spent[at] = (np.take_along_axis(x, best, 1) for x in (ids, scores, done))
            inside = score >= cosine - 1e-4
            row, column = np.nonzero(inside & (found != queries[:, None]))
            yield queries[row], found[row, column]
            if width < len(vectors):
                longer.append(queries[inside[:, -1]])
        waiting = np.concatenate(longer) if longer else waiting[:0]
        if width >= 8 * WIDTH:
            break
        width *= 2
    # Lists still full are replaced by a scan of all vectors.
    for first in range(0, len(waiting), 256):
        queries = waiting[first : first + 256]
        row, column = np.nonzero(vectors[queries] @ vectors.T >= cosine - 1e-4)
        other = queries[row] != column
        yield queries[row[other]], column[other]


def _search_shard(rows: pd.DataFrame, cosine: float, width: int) -> pd.DataFrame:
    """Search one shard's part of the united graph; verify and count the links of each family found."""
    exact, ids, copies = unit(rows.vector), rows.node.to_numpy(), rows.copies.to_numpy()
    vectors = exact.astype(np.float32)
    place = pd.Index(ids)
    lists = [place.get_indexer(n) for n in rows.neighbours]
    lists = [n[n >= 0] for n in lists]
    neighbours = np.full((len(ids), max(1, max(map(len, lists)))), -1)
    for k, n in enumerate(lists):
        neighbours[k, : len(n)] = n
    medoid = int(np.argmax(vectors @ vectors.mean(0)))
    label = np.arange(len(ids))
    for a, b in search(vectors, neighbours, medoid, cosine, width):
        join(label, a, b)
    homes = np.full((len(ids), max(map(len, rows.homes))), 0)
    for k, h in enumerate(rows.homes):
        homes[k] = np.concatenate([h, np.full(homes.shape[1] - len(h), h[0])])
    shard, nodes, links, ends, linked = int(rows.shard.iloc[0]), [], [], [], np.arange(len(ids))
    for family in families(label):
        for first in range(0, len(family), 256):
            part = family[first : first + 256]
            close = exact[part] @ exact[family].T >= cosine
            close[np.arange(len(part)), first + np.arange(len(part))] = False
            a, b = np.nonzero(close)
            # A pair that shares several shards counts in the first of them.
            shared = np.where((homes[part[a]][:, :, None] == homes[family[b]][:, None, :]).any(2), homes[part[a]], np.iinfo(np.int64).max).min(1)
            own = shared == shard
            nodes.append(ids[part])
            links.append(np.bincount(a[own], copies[family[b[own]]], len(part)).astype(np.int64))
            ends += join(linked, part[a], family[b])
    joined = ids[np.array(ends, np.int64).reshape(-1, 2)]
    counted = pd.DataFrame({"node": np.concatenate(nodes) if nodes else [], "links": np.concatenate(links) if links else [], "other": None})
    return pd.concat([counted, pd.DataFrame({"node": joined[:, 0], "links": None, "other": joined[:, 1]})]).astype("Int64")


def families(label: np.ndarray) -> list[np.ndarray]:
    """The positions of each label that two and more have."""
    order = np.argsort(label, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(label[order])) + 1)
    return [g for g in groups if len(g) > 1]


def audit(classes: DataFrame, found: DataFrame, cosine: float) -> float:
    """The share of true links that were found, for up to AUDIT_ROWS vectors held against all others of their label."""
    queries = classes.orderBy(F.xxhash64("node", F.lit(3))).limit(AUDIT_ROWS).select("node", "label", "vector").toPandas()
    if not len(queries):
        return 1.0
    targets = unit(queries.vector)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(queries), np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = batch.to_pandas()
                close = (targets @ unit(rows.vector).T >= cosine) & (queries.label.to_numpy()[:, None] == rows.label.to_numpy())
                close &= queries.node.to_numpy()[:, None] != rows.node.to_numpy()
                total += close @ rows.copies.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(queries.node.to_numpy()), pa.array(total)], ["node", "links"])

    true = classes.select("node", "label", "vector", "copies").mapInArrow(scan, "node long, links long").groupBy("node").agg(F.sum("links").alias("true"))
    seen = found.where("other is null").groupBy("node").agg(F.sum("links").alias("seen"))
    row = true.join(seen, "node", "left").agg(F.sum("true"), F.sum(F.least("true", F.coalesce("seen", F.lit(0))))).first()
    return row[1] / row[0] if row[0] else 1.0
