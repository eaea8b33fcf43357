"""Exact and near duplicates of texts, and of vectors, against brute force."""

import hashlib
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import near_duplicates as near
from eventide.llm import vector_graph
from eventide.llm.exact_duplicates import exact_duplicates, repeated_fingerprints
from eventide.operators.components import connected_components
from tests.llm.texts import ODD_TEXTS, documents, edited, sentences

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def least_reachable(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_exact_duplicates_match_grouping_by_text(spark):
    texts = ODD_TEXTS + sentences(60, 1) * 2 + ["hot copy"] * 50
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in exact_duplicates(docs).collect()}
    groups = {}
    for r in docs.collect():
        groups.setdefault((r.text or "").translate(LOWER), []).append(r.doc_id)
    assert len(rows) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            want = (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            assert (rows[i].keep_id, rows[i].group_size, rows[i].kept, rows[i].text_sha256) == want


def test_filters_merge_without_loss(spark):
    values = [5, -7, 5, 2**62, -(2**63), 0, 0, 0, -1, -1, 2**48, 2**48 + 1]
    found = repeated_fingerprints(spark.createDataFrame([(v,) for v in values], "f long").repartition(5))
    assert {(r.fingerprint, r.copies) for r in found.collect()} == {(5, 2), (0, 3), (-1, 2)}


def shingle_set(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("limits", [None, (4, 300)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, limits):
    if limits:  # small limits make regions split deeper and families be compared in blocks
        monkeypatch.setattr(near, "REGION_LIMIT", limits[0])
        monkeypatch.setattr(near, "BLOCK_SHINGLES", limits[1])
    base = [t for t in sentences(12, 2, 200) if len(t.split()) > 60]
    texts = ODD_TEXTS + sentences(30, 3) + [edited(t, k, e) for t in base for k, e in enumerate([0, 0, 1, 1, 2, 3, 5, 9])]
    docs = documents(spark, texts)
    sets = {r.doc_id: shingle_set(r.text) for r in docs.collect()}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    assert links
    want = least_reachable(sets, links)
    for r in near.near_duplicates(docs).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)


def test_large_families_are_joined_in_bounded_memory():
    # 3000 similar sets have 4.5 million similar pairs, over 600 MB as Python tuples.
    sets = [np.append(np.arange(20, dtype=np.uint64), np.uint64(100 + k)) for k in range(3000)]
    tracemalloc.start()
    links = near.similar_links(sets, 85)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(links) == 2999 and len(set(links.ravel().tolist())) == 3000
    assert peak < 150e6


def test_families_of_many_small_sets_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_SETS", 20)
    text = " ".join(f"w{k}" for k in range(60))
    docs = documents(spark, [f"{text} end{k}" for k in range(200)])
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    families = texts.select(F.col("id").alias("class"), F.lit(1).cast("long").alias("family"), F.lit(57).cast("long").alias("n_shingles"))
    links = near._confirmed_links(texts, families, 5, 85)
    assert {r.component for r in connected_components(links).collect()} == {0}
    assert connected_components(links).count() == 200


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(10, 60)] + [(100, k) for k in range(101, 130)] + [(7, 7), (300, 200), (200, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = least_reachable({n for pair in links for n in pair}, links)
    assert got == {n: c for n, c in want.items() if n != 7}


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, node long, shard string")


@pytest.mark.parametrize("shard", [3000, 60])
def test_vector_links_match_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_graph, "SHARD", shard)
    random = np.random.default_rng(4)
    centres = random.normal(size=(40, 16))
    values = [(centres[k % 40] + random.normal(size=16) * 0.08).tolist() for k in range(300)]
    rows = [(k, v, k % 40 % 3, 1, "s") for k, v in enumerate(values)]
    rows += [(1000 + k, values[5], 5 % 3, 1, "s") for k in range(4)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None, *values[0][1:]], [float("inf"), *values[0][1:]]]
    rows += [(2000 + k, v, 0, 1, "s") for k, v in enumerate(odd)] + [(3000, values[0], None, 1, "s"), (3001, values[0], None, 1, "s")]
    table = vectors(spark, rows)
    kept = [(r.vec_id, r.label, np.array(r.embedding, float)) for r in table.collect() if r.vec_id < 2000]
    unit = np.stack([v / np.linalg.norm(v) for _, _, v in kept])
    close = unit @ unit.T >= 0.98
    links = [(a[0], b[0]) for i, a in enumerate(kept) for j, b in enumerate(kept) if i != j and close[i, j] and a[1] == b[1]]
    want = least_reachable([r[0] for r in rows], links)
    got = {r.vec_id: r for r in vector_graph.near_duplicate_vectors(table).collect()}
    assert len(got) == len(rows)
    found = sum(r.n_links for r in got.values())
    assert 0.9 * len(links) <= found <= len(links)
    if shard == 3000:
        assert all(got[i].component_id == c for i, c in want.items())
    assert all(got[i].n_links == 0 and got[i].kept for i in got if i >= 2000)


def test_links_behind_full_search_lists_are_found():
    # Two dense groups, linked only by one vector of each that has hundreds of nearer neighbours.
    angle = np.concatenate([np.linspace(0, 0.01, 400), np.linspace(0.205, 0.215, 400)])
    points = np.stack([np.cos(angle), np.sin(angle)], 1).astype(np.float32)
    near_ones = np.array([[(k + 1) % 400 + k // 400 * 400, (k + 400) % 800] for k in range(800)])
    found = {(int(a), int(b)) for x, y in vector_graph.search(points, near_ones, 0, 0.98, 24) for a, b in zip(x, y)}
    assert (399, 400) in found and (400, 399) in found


def test_dense_groups_that_pivots_cannot_separate_keep_all_links(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD", 40)
    random = np.random.default_rng(5)
    values = random.normal(size=64) + random.normal(size=(500, 64)) * 0.05
    table = vectors(spark, [(k, v.tolist(), 1, 1, "s") for k, v in enumerate(values)])
    rows = vector_graph.near_duplicate_vectors(table).collect()
    assert {(r.n_links, r.component_id) for r in rows} == {(499, 0)}


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert exact_duplicates(docs).count() == near.near_duplicates(docs).count() == 0
    assert vector_graph.near_duplicate_vectors(vectors(spark, [])).count() == 0
