"""Toxic spans by a linear-chain conditional random field, summed up to document scores.

Labels exist for whole documents. Words and word beginnings that occur in toxic documents far
more often than chance allows mark the toxic tokens there, which gives labelled tokens. A
two-state chain is trained on short windows around them and on windows of clean documents.
Every token of every text then gets its marginal probability by the forward-backward recursions;
a document's score is a logistic function of its highest marginal and of their sum, fitted on the
labelled documents, and tokens above one half are reported with their offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.quality import labelled_sample, lasso_logistic
from eventide.llm.words import SPACE, Words, mix, words_of
from eventide.session import save_intermediate, small_batches

TRAINING_ROWS = 20_000  # labelled documents that the model is learnt from, at most
WINDOWS, REACH = 20_000, 4  # training windows, at most, and the tokens on either side of their middle
BEGINNINGS = (4, 5, 6, 7, 8)  # bytes of a word that count as features of their own
MAX_SCALE = 30.0

GAPS = SPACE.copy()
GAPS[[c for c in range(33, 127) if not chr(c).isalnum()]] = True


@dataclass(frozen=True)
class Chain:
    """Feature weights (sorted hashes) in favour of the toxic state, the bias, and log transitions."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """The summed weight of each token's features (one row per token)."""
        total = np.full(len(features), self.bias)
        if len(self.features):
            for column in features.T:
                at = np.minimum(np.searchsorted(self.features, column), len(self.features) - 1)
                total += np.where(self.features[at] == column, self.weights[at], 0.0)
        return np.clip(total, -MAX_SCALE, MAX_SCALE)


def token_features(part: Words) -> np.ndarray:
    """Hashes of each token and of its beginnings; a short token repeats itself as its beginning."""
    columns = [part.hashes]
    for k, size in enumerate(BEGINNINGS):
        ends = np.minimum(part.starts + size, part.ends)
        columns.append(mix(part.span_hash(part.starts, ends) + np.uint64(k + 1)))
    return np.stack(columns, 1)


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each feature, in how many toxic and clean documents it occurs."""
    for batch in batches:
        toxic = batch.column("label").to_numpy() > 0
        found = [[], []]
        for part in words_of(batch.column("text"), GAPS):
            features = token_features(part)
            for k, (a, b) in enumerate(zip(part.offsets[:-1], part.offsets[1:])):
                found[int(toxic[part.first + k])].append(np.unique(features[a:b]))
        for label, sets in enumerate(found):
            if sets:
                values, counts = np.unique(np.concatenate(sets), return_counts=True)
                columns = [pa.array(values.view(np.int64)), pa.array(counts * label), pa.array(counts * (1 - label))]
                yield pa.RecordBatch.from_arrays(columns, ["feature", "toxic", "clean"])


def telling_features(sample: DataFrame) -> np.ndarray:
    """Features tied to toxic documents beyond chance, by a likelihood-ratio test corrected for their number."""
    toxic_docs, docs = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    if not 0 < toxic_docs < docs:
        return np.zeros(0, np.uint64)
    counts = sample.mapInArrow(_feature_counts, "feature long, toxic long, clean long")
    counts = save_intermediate(counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "feature-counts")
    share = toxic_docs / docs
    both = F.col("toxic") + F.col("clean")
    term = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(F.lit(0.0))
    ratio = 2 * (term(F.col("toxic"), both * share) + term(F.col("clean"), both * (1 - share)))
    needed = float(2 * np.log(max(counts.count(), 2)))
    rows = counts.where((F.col("toxic") >= 9 * F.col("clean")) & (ratio > needed)).select("feature").toPandas()
    features = np.sort(rows.feature.to_numpy().view(np.uint64))
    # Copies of one toxic document make all its words look toxic, but always after the same word.
    settings = sample.where("label > 0").mapInArrow(lambda b: _settings(b, features), "feature long, before long")
    distinct = settings.distinct().groupBy("feature").count().where(F.col("count") >= float(needed / (-2 * np.log(share))))
    return np.sort(distinct.select("feature").toPandas().feature.to_numpy().view(np.uint64))


def _settings(batches: Iterator[pa.RecordBatch], features: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each occurrence of one of ``features``, with the hash of the token before it."""
    for batch in batches:
        for part in words_of(batch.column("text"), GAPS):
            own = token_features(part)
            token, column = np.nonzero(np.isin(own, features))
            before = np.concatenate([[np.uint64(0)], own[:-1, 0]])[token] if len(token) else own[:0, 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[token, column].view(np.int64)), pa.array(before.view(np.int64))], ["feature", "before"]
            )


def _windows(batches: Iterator[pa.RecordBatch], telling: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Windows of labelled tokens: around telling tokens, and at one hashed place of each clean document."""
    span = np.arange(-REACH, REACH + 1)
    for batch in batches:
        toxic = batch.column("label").to_numpy() > 0
        rows, tags = [], []
        for part in words_of(batch.column("text"), GAPS):
            features = token_features(part)
            marked = np.isin(features, telling).any(1) if len(telling) else np.zeros(len(features), bool)
            for k, (a, b) in enumerate(zip(part.offsets[:-1], part.offsets[1:])):
                if b == a:
                    continue
                middles = a + np.flatnonzero(marked[a:b])
                if not toxic[part.first + k]:
                    middles = np.append(middles, a + int(features[a, 0] % np.uint64(b - a)))
                    marked[a:b] = False
                for middle in middles:
                    at = middle + span
                    inside = (at >= a) & (at < b)
                    at = np.clip(at, a, b - 1)
                    rows.append(np.where(inside[:, None], features[at], np.uint64(0)).tobytes())
                    tags.append(np.where(inside, marked[at], False).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(tags, pa.binary())], ["features", "tags"])


def fit_chain(features: np.ndarray, tags: np.ndarray, rounds: int = 150) -> Chain:
    """Fit the chain by gradient ascent on the windows' conditional likelihood.

    ``features`` is (window, token, feature) with 0 for none, ``tags`` is (window, token) in {0, 1}.
    """
    if not tags.any():
        return Chain(np.zeros(0, np.uint64), np.zeros(0), -10.0, np.zeros((2, 2)))
    names, index = np.unique(features, return_inverse=True)
    index = index.reshape(-1, features.shape[2])
    windows, length = tags.shape
    pairs = np.bincount((tags[:, :-1] * 2 + tags[:, 1:]).reshape(-1), minlength=4).reshape(2, 2)
    value = np.zeros(len(names) + 5)
    first, second = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, rounds + 1):
        weights, bias, moves = value[: len(names)], value[len(names)], value[-4:].reshape(2, 2)
        score = np.zeros((windows, length, 2))
        score[:, :, 1] = (weights[index].sum(1) + bias).reshape(windows, length)
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0]
        for t in range(1, length):
            forward[:, t] = np.logaddexp(forward[:, t - 1, :1] + moves[0], forward[:, t - 1, 1:] + moves[1]) + score[:, t]
        for t in range(length - 2, -1, -1):
            ahead = score[:, t + 1] + backward[:, t + 1]
            backward[:, t] = np.logaddexp(moves[:, 0] + ahead[:, :1], moves[:, 1] + ahead[:, 1:])
        total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
        chance = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None])
        error = (tags - chance).reshape(-1)
        slope = np.zeros_like(value)
        slope[: len(names)] = np.bincount(index.reshape(-1), np.repeat(error, index.shape[1]), len(names))
        slope[len(names)] = error.sum()
        joint = forward[:, :-1, :, None] + moves + (score + backward)[:, 1:, None, :] - total[:, None, None, None]
        slope[-4:] = (pairs - np.exp(joint).sum((0, 1))).reshape(-1)
        slope -= 0.05 * value
        slope[0] *= names[0] != 0  # 0 stands for no feature
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        value = value + 0.15 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    kept = np.abs(value[: len(names)]) > 0.05
    return Chain(names[kept], value[: len(names)][kept], float(value[len(names)]), value[-4:].reshape(2, 2))


def _scan(steps: np.ndarray, longest: int) -> np.ndarray:
    """Running products of 2x2 matrices (4, n), scaled; product ``i`` is ``steps[i] @ ... @ steps[0]``."""
    a, b, c, d = steps.copy()
    reach = 1
    while reach < longest:
        e, f, g, h = a[:-reach], b[:-reach], c[:-reach], d[:-reach]
        p, q, r, s = a[reach:], b[reach:], c[reach:], d[reach:]
        new = (p * e + q * g, p * f + q * h, r * e + s * g, r * f + s * h)
        scale = 1 / np.maximum(np.maximum(new[0], new[1]), np.maximum(new[2], new[3]))
        for old, value in zip((a, b, c, d), new):
            old[reach:] = value * scale
        reach *= 2
    return np.stack([a, b, c, d])


def marginals(evidence: np.ndarray, offsets: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Each token's probability of the toxic state, for many texts at once.

    The ratio of the two states' messages changes from token to token by a fraction of linear terms,
    that is, by a 2x2 matrix. A text's first matrix ignores what came before it, so one running
    product serves all texts.
    """
    if not len(evidence):
        return np.zeros(0)
    (stay, leave), (enter_back, toxic) = np.exp(transitions - transitions.max())
    lengths = np.diff(offsets)
    starts, ends = offsets[:-1][lengths > 0], offsets[1:][lengths > 0] - 1
    odds, ones = np.exp(evidence), np.ones(len(evidence))
    ahead = np.stack([odds * toxic, odds * leave, ones * enter_back, ones * stay])
    ahead[:, starts] = np.stack([0 * odds[starts], odds[starts], 0 * odds[starts], ones[starts]])
    after = np.concatenate([odds[1:], [1.0]])
    back = np.stack([after * toxic, ones * enter_back, after * leave, ones * stay])
    back[:, ends] = np.array([[0.0], [1.0], [0.0], [1.0]])
    longest = int(lengths.max())
    forward = _scan(ahead, longest)
    backward = _scan(back[:, ::-1], longest)[:, ::-1]
    ratio = (forward[1] / np.maximum(forward[3], 1e-300)) * (backward[1] / np.maximum(backward[3], 1e-300))
    return 1 - 1 / (1 + ratio)


def _tag(batches: Iterator[pa.RecordBatch], chain: Chain) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]))
    for batch in batches:
        highest, sums, spans = [], [], []
        for part in words_of(batch.column("text"), GAPS):
            chance = marginals(chain.evidence(token_features(part)), part.offsets, chain.transitions)
            best = np.zeros(len(part.offsets) - 1)
            filled = np.diff(part.offsets) > 0
            if len(chance):
                best[filled] = np.maximum.reduceat(chance, part.offsets[:-1][filled])
            highest.append(best)
            sums.append(np.diff(np.concatenate([[0.0], np.cumsum(chance)])[part.offsets]))
            own = [[] for _ in best]
            hits = np.flatnonzero(chance > 0.5)
            if len(hits):
                letters = np.concatenate([[0], np.cumsum((part.raw & 0xC0) != 0x80)])
                for i, k in zip(hits, np.searchsorted(part.offsets, hits, "right") - 1):
                    start = letters[part.bounds[k]]
                    own[k].append({"start": letters[part.starts[i]] - start, "end": letters[part.ends[i]] - start, "probability": chance[i]})
            spans += own
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(np.concatenate(c) if c else np.zeros(0)) for c in (highest, sums)), pa.array(spans, spans_type)],
            [batch.schema.names[0], "highest", "expected", "spans"],
        )


TAGS = "highest double, expected double, spans array<struct<start: long, end: long, probability: double>>"


def fit_document_score(tagged: DataFrame) -> Column:
    """The probability that a document is toxic, as an expression over ``highest`` and ``expected``.

    ``tagged`` has them for labelled documents, beside their ``label``. A higher value never lowers the score.
    """
    peak = F.log((F.col("highest") + 1e-4) / (1 - F.col("highest") + 1e-4))
    rows = tagged.select("label", peak.alias("peak"), F.log1p("expected").alias("sum")).toPandas()
    if rows.label.nunique() < 2:
        return F.col("highest")
    intercept, weights = lasso_logistic(rows[["peak", "sum"]].to_numpy(np.float32), rows.label.to_numpy(float), 0.0, rounds=3000)
    total = F.lit(intercept) + F.lit(max(float(weights[0]), 0.0)) * peak + F.lit(max(float(weights[1]), 0.0)) * F.log1p("expected")
    return 1 / (1 + F.exp(-total))


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """``id, score, predicted, spans`` of every document.

    ``score`` is the probability that the document is toxic, near 0 for null and empty texts;
    ``spans`` lists the toxic tokens' character offsets. The chain is learnt from the rows of
    ``labels`` (``doc_id, toxic``) for which ``usable`` holds, at most TRAINING_ROWS of them; without
    toxic and clean ones among them every score is near 0. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sample = save_intermediate(labelled_sample(texts, labels, "toxic", usable, TRAINING_ROWS), "labelled-texts")
    with small_batches(docs.sparkSession):
        telling = telling_features(sample)
        windows = sample.mapInArrow(lambda b: _windows(b, telling), "features binary, tags binary")
        rows = windows.orderBy(F.xxhash64("features")).limit(WINDOWS).toPandas()
        shape = (len(rows), 2 * REACH + 1)
        features = np.frombuffer(b"".join(rows.features), np.uint64).reshape(*shape, len(BEGINNINGS) + 1)
        chain = fit_chain(features, np.frombuffer(b"".join(rows.tags), np.uint8).reshape(shape).astype(np.int64))
        score = fit_document_score(sample.mapInArrow(lambda b: _tag(b, chain), f"label int, {TAGS}"))
    tagged = texts.mapInArrow(lambda b: _tag(b, chain), f"id {texts.schema['id'].dataType.simpleString()}, {TAGS}").withColumn("score", score)
    return tagged.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "spans")


def held_out_of_learning(id_col: str = "doc_id") -> Column:
    """Documents whose labels never enter learning: the CRC-32 of the id leaves 1 when divided by 3."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def score_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text in ``documents``, learnt from the ``labels`` that are not held out."""
    scored = score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"), ~held_out_of_learning())
    return scored.select("doc_id", held_out_of_learning().alias("held_out"), "score", "predicted", "spans")
