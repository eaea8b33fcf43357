"""Text quality by a sparse ensemble of rules over text statistics.

Every text is reduced to a few statistics: lengths, repetition, capitals, symbols, punctuation.
Small boosted trees over labelled texts suggest rules, each the conjunction of the splits on a
path from the root. A lasso logistic regression keeps the few rules that matter. The result is
compiled into one Spark column expression over the statistics, which scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import words_of

STATISTICS = (
    "log_words", "word_length", "repeats", "distinct", "top_word", "capitals", "symbols",
    "bars", "exclamations", "stops", "digits", "lines", "worst_repeats", "worst_symbols", "worst_capitals",
)
TRAINING_ROWS = 20_000  # labelled texts that the rules are learnt from, at most
TREES, TREE_DEPTH, BINS = 30, 3, 32
PENALTY = 2e-4
WINDOW = 64  # words of the stretch in which the "worst" statistics look for local faults

_KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "symbols": b"#$%&*@^~<>{}[]=+_\\/|!",
    "bars": b"|",
    "exclamations": b"!",
    "stops": b".,;:?",
    "digits": b"0123456789",
    "lines": b"\n",
}
_TABLES = {name: np.isin(np.arange(256), list(chars)) for name, chars in _KINDS.items()}


def text_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the statistics of the ``text`` column and drop the text; a text without words has all 0."""
    for batch in batches:
        parts = [_statistics(part) for part in words_of(batch.column("text"))]
        values = np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)))
        others = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in others), *(pa.array(values[:, k]) for k in range(len(STATISTICS)))], [*others, *STATISTICS]
        )


def _statistics(part) -> np.ndarray:
    hashes, offsets, bounds = part.hashes, part.offsets, part.bounds
    words = np.diff(offsets)
    per_word, size = np.maximum(words, 1), np.maximum(np.diff(bounds), 1)

    def within(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[edges[1:]] - total[edges[:-1]]

    same = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)]
    same[offsets[:-1][words > 0]] = False
    out = dict.fromkeys(STATISTICS)
    out["log_words"] = np.log1p(words)
    out["word_length"] = within(np.where(True, part.ends - part.starts, 0), offsets) / per_word
    out["repeats"] = within(same, offsets) / per_word
    distinct, top = np.zeros(len(words)), np.zeros(len(words))
    for k in np.flatnonzero(words):
        counts = np.unique(hashes[offsets[k] : offsets[k + 1]], return_counts=True)[1]
        distinct[k], top[k] = len(counts), counts.max()
    out["distinct"], out["top_word"] = distinct / per_word, top / per_word
    for name, table in _TABLES.items():
        flags = table[part.raw]
        out[name] = within(flags, bounds) / (size if name in ("capitals", "digits", "symbols") else per_word)
        if name in ("symbols", "capitals"):
            total = np.concatenate([[0], np.cumsum(flags)])
            out[f"worst_{name}"] = _worst((total[part.ends] - total[part.starts]) / np.maximum(part.ends - part.starts, 1), offsets)
    out["worst_repeats"] = _worst(same.astype(float), offsets)
    return np.stack([out[name].astype(float) for name in STATISTICS], 1)


def _worst(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The highest mean of ``values`` over any WINDOW words in a row of each text."""
    total = np.concatenate([[0.0], np.cumsum(values)])
    words = np.diff(offsets)
    end = np.minimum(np.arange(len(values)) + WINDOW, np.repeat(offsets[1:], words))
    start = np.maximum(end - WINDOW, np.repeat(offsets[:-1], words))
    mean = (total[end] - total[start]) / np.maximum(end - start, 1)
    out = np.zeros(len(words))
    if len(values):
        out[words > 0] = np.maximum.reduceat(mean, offsets[:-1][words > 0])
    return out


@dataclass(frozen=True)
class Rule:
    """A weight, and the conditions ``(statistic, at most?, threshold)`` that must all hold for it."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        tests = [F.col(s) <= t if at_most else F.col(s) > t for s, at_most, t in self.conditions]
        column = tests[0]
        for test in tests[1:]:
            column = column & test
        return column


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        """The probability of label 1 as one column expression over the statistics."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.holds(), F.lit(rule.weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def fit_rules(values: np.ndarray, labels: np.ndarray, seed: int = 1) -> RuleEnsemble:
    """Learn the ensemble from the statistics (one row per text) and 0/1 labels of some texts.

    With no text, or one label only, the score is the smoothed share of label 1.
    """
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(prior / (1 - prior)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(start, ())
    edges = [np.unique(np.quantile(values[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) for k in range(values.shape[1])]
    binned = np.stack([np.searchsorted(e, values[:, k]) for k, e in enumerate(edges)], 1)
    rules, margin, random = {}, np.full(len(labels), start), np.random.default_rng(seed)
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-margin))
        residual, weight = labels - chance, chance * (1 - chance) + 1e-6
        rows = np.flatnonzero(random.random(len(labels)) < 0.7)
        columns = np.flatnonzero(random.random(values.shape[1]) < 0.7)
        for path, inside, leaf in _tree(binned, residual, weight, rows, columns if len(columns) else np.arange(values.shape[1])):
            rules[path] = inside
            if leaf:
                chosen = inside[rows]
                margin[inside] += 0.3 * residual[rows][chosen].sum() / (weight[rows][chosen].sum() + 1)
    paths = list(rules)
    matrix = np.stack([rules[p] for p in paths], 1).astype(np.float32) if paths else np.zeros((len(labels), 0), np.float32)
    intercept, weights = lasso_logistic(matrix, labels, start)
    kept = [
        Rule(tuple((STATISTICS[k], at_most, float(edges[k][b])) for k, at_most, b in path), float(w))
        for path, w in zip(paths, weights)
        if abs(w) > 1e-3
    ]
    return RuleEnsemble(intercept, tuple(kept))


def _tree(binned, residual, weight, rows, columns) -> Iterator[tuple[tuple, np.ndarray, bool]]:
    """Every node below the root of one tree: its path, the rows it holds, whether it is a leaf."""
    waiting = [((), np.ones(len(binned), bool))]
    while waiting:
        path, inside = waiting.pop()
        own = rows[inside[rows]]
        best = (1e-3 * len(rows) ** 0.5, None, None)
        if len(path) < TREE_DEPTH and len(own) >= 10:
            g, h = residual[own], weight[own]
            for k in columns:
                left_g, left_h = (np.cumsum(np.bincount(binned[own, k], x, BINS))[:-1] for x in (g, h))
                gain = left_g**2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1) - g.sum() ** 2 / (h.sum() + 1)
                at = int(np.argmax(gain))
                if gain[at] > best[0] and at < binned[:, k].max():
                    best = (gain[at], k, at)
        if path:
            yield path, inside, best[1] is None
        if best[1] is not None:
            below = binned[:, best[1]] <= best[2]
            waiting += [((*path, (best[1], True, best[2])), inside & below), ((*path, (best[1], False, best[2])), inside & ~below)]


def lasso_logistic(matrix: np.ndarray, labels: np.ndarray, intercept: float, rounds: int = 400) -> tuple[float, np.ndarray]:
    """L1-penalised logistic regression by accelerated proximal gradient steps."""
    n, mean = len(labels), matrix.mean(0)
    centred = matrix - mean
    vector = np.ones(matrix.shape[1], np.float32)
    for _ in range(20):
        vector = centred.T @ (centred @ vector)
        vector /= np.linalg.norm(vector) + 1e-12
    step = 1 / (0.25 * float(np.linalg.norm(centred @ vector) ** 2) / n + 0.25)
    weights = momentum = np.zeros(matrix.shape[1])
    base = base_momentum = intercept
    t = 1.0
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-(centred @ momentum.astype(np.float32) + base_momentum))) - labels
        moved = momentum - step * (centred.T @ error.astype(np.float32)) / n
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
        new_base = base_momentum - step * error.mean()
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        momentum = new + (t - 1) / t_new * (new - weights)
        base_momentum = new_base + (t - 1) / t_new * (new_base - base)
        weights, base, t = new, new_base, t_new
    return float(base - mean @ weights), weights


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, usable: Column, rows: int) -> DataFrame:
    """``label, text`` of up to ``rows`` labelled documents, chosen by a hash of their id.

    ``docs`` has ``id, text``; ``labels`` has ``doc_id`` and ``label_col``. Missing labels are left out.
    """
    known = labels.where(usable & F.col(label_col).isNotNull()).select(F.col("doc_id").alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(rows)
    return docs.join(F.broadcast(chosen), "id").select("label", "text")


def score_quality(docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """``id, score, predicted`` and the statistics of every document.

    ``score`` is the probability of label 1 (good), from the text alone; null and empty texts are
    scored like any other. The rules are learnt from the rows of ``labels`` (``doc_id, quality``) for
    which ``usable`` holds, at most TRAINING_ROWS of them.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    columns = ", ".join(f"{s} double" for s in STATISTICS)
    sample = labelled_sample(texts, labels, "quality", usable, TRAINING_ROWS).mapInArrow(text_statistics, f"label int, {columns}").toPandas()
    ensemble = fit_rules(sample[list(STATISTICS)].to_numpy(), sample.label.to_numpy(float))
    measured = texts.mapInArrow(text_statistics, f"id {texts.schema['id'].dataType.simpleString()}, {columns}")
    scored = measured.withColumn("score", ensemble.score())
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), *STATISTICS)


def score_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text in ``documents``; ids whose CRC-32 leaves 2 when divided by 4 are held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
