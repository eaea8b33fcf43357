"""Secrets in texts: a scan for candidates, and a random forest that removes false findings.

Every value that follows an assignment (``password = "..."``, ``key: ...``) is a candidate, whatever
its length and characters. So is any run of at least MIN_LENGTH letters, digits and joining marks with
a digit in it, wherever it stands. The forest judges a candidate by its length, the changes between
letters and digits inside it, the share that dictionary words cover, how much it looks like a path or
host name, and how often the word before it stood before a true secret. It is trained on findings that
people have labelled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.suffix_tree import find, word_counts
from eventide.llm.words import SPACE, Words, words_of
from eventide.session import save_intermediate

MIN_LENGTH = 12
DICTIONARY_SHARE = 1e-5  # share of all words above which a word belongs to the dictionary
WORD_SIZES = range(4, 10)  # lengths of dictionary words looked for inside a candidate
TRAINING_ROWS = 20_000  # labelled findings that the forest is trained on, at most
FEATURES = ("length", "digits", "capitals", "transitions", "variety", "coverage", "path_parts", "before_secret")

GAPS = SPACE.copy()
GAPS[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in "+/_.-"]] = True
# The value after "=", "=>", ":=" or a colon that a space or quote follows: a quoted string, or else up to the next space.
ASSIGNED = re.compile(rb"""(?<![=!<>:])(?:=>?|:=|:(?=[ \t"']))[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"'=][^\s"']*))""")
_KIND = np.zeros(256, np.int8)
_KIND[48:58], _KIND[65:91], _KIND[97:123] = 1, 2, 3


def _spans(part: Words, kind: np.ndarray) -> list[tuple[int, int, int]]:
    """``document, start, end`` of every candidate in a slice of texts, in order."""
    size = len(part.raw)
    digits = np.concatenate([[0], np.cumsum(kind == 1)])
    document = np.searchsorted(part.offsets, np.arange(len(part.starts)), "right") - 1
    # Equals signs at the end of a run belong to it, as padding.
    other = np.append(np.where(part.raw == ord("="), size, np.arange(size)), size)
    limit = part.bounds[document + 1]
    padded = np.minimum(np.minimum.accumulate(other[::-1])[::-1][part.ends], limit)
    ends = np.where((padded == limit) | GAPS[part.raw[np.minimum(padded, size - 1)]], padded, part.ends)
    runs = np.flatnonzero((ends - part.starts >= MIN_LENGTH) & (digits[part.ends] > digits[part.starts]))
    spans = set(zip(document[runs].tolist(), part.starts[runs].tolist(), ends[runs].tolist()))
    raw = part.raw.tobytes()
    for number, (first, last) in enumerate(pairwise(part.bounds.tolist())):
        for match in ASSIGNED.finditer(raw[first:last]):
            start, value = first + match.start(match.lastindex), match[match.lastindex]
            if match.lastindex == 3:
                value = value.rstrip(b".,;)]}")
            if value.strip():
                spans.add((number, start, start + len(value)))
    return sorted(spans)


def _candidates(batches: Iterator[pa.RecordBatch], dictionary: np.ndarray) -> Iterator[pa.RecordBatch]:
    names = ["id", "start", "finding", "before", *FEATURES[:-1]]
    for batch in batches:
        ids, rows = batch.column("id").to_pylist(), []
        for part in words_of(batch.column("text"), GAPS):
            kind = _KIND[part.raw]
            spans = _spans(part, kind)
            letters = np.concatenate([[0], np.cumsum((part.raw & 0xC0) != 0x80)]) if spans else None
            for document, a, b in spans:
                text, own = part.raw[a:b].tobytes(), kind[a:b]
                covered = np.zeros(b - a, bool)
                for size in WORD_SIZES:
                    starts = np.arange(a, b - size + 1)
                    if len(starts):
                        for at in starts[find(dictionary, part.span_hash(starts, starts + size).view(np.int64))[1]] - a:
                            covered[at : at + size] = True
                before = int(np.searchsorted(part.ends, a, "right")) - 1
                known = before >= part.offsets[document]
                rows.append((
                    ids[part.first + document], int(letters[a] - letters[part.bounds[document]]), text.decode("utf-8", "replace"),
                    part.data[part.starts[before] : part.ends[before]].tobytes().decode("utf-8", "replace") if known else "",
                    float(b - a), float((own == 1).mean()), float((own == 2).mean()), float((own[1:] != own[:-1]).sum() / (b - a)),
                    len(set(text)) / (b - a), float(covered.mean()), float(text.count(b"/") + text.count(b".")),
                ))
        columns = list(zip(*rows)) or [[]] * len(names)
        kinds = [batch.schema.field("id").type, pa.int64(), pa.string(), pa.string(), *[pa.float64()] * (len(FEATURES) - 1)]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def secret_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, start, finding, before`` and the features of every candidate in every text; ``start`` counts characters."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    counts = texts.select("text").mapInArrow(word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = save_intermediate(counts, "dictionary-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # At most 1 / DICTIONARY_SHARE words reach this share.
    words = counts.where(F.col("n") >= max(2, DICTIONARY_SHARE * total)).select("word").toPandas().word.to_numpy()
    dictionary = np.sort(words)
    columns = ", ".join(f"{f} double" for f in FEATURES[:-1])
    schema = f"id {texts.schema['id'].dataType.simpleString()}, start long, finding string, before string, {columns}"
    return save_intermediate(texts.mapInArrow(lambda b: _candidates(b, dictionary), schema), "secret-candidates")


def scan_secrets(docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``id, start, length, finding_sha256, score, predicted`` of every candidate in ``docs``.

    ``findings`` holds judged candidates: ``finding, label`` (1: a secret), at most TRAINING_ROWS
    distinct ones of which are used. The secret itself is not repeated in the result. Null and empty
    texts have no candidates; without findings of both labels every score is the share of secrets
    among them (0.5 if there are none).
    """
    candidates = secret_candidates(docs, id_col, text_col)
    judged = findings.where("finding is not null and label is not null").groupBy("finding").agg(F.max("label").alias("label"))
    judged = judged.orderBy(F.xxhash64("finding")).limit(TRAINING_ROWS)
    training = save_intermediate(candidates.dropDuplicates(["finding"]).join(F.broadcast(judged), "finding"), "judged-candidates")
    # The training rows bound this table of words.
    words = training.groupBy("before").agg(((F.sum("label") + 0.5) / (F.count(F.lit(1)) + 1)).alias("before_secret"))
    secrets, rows = training.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    share = (secrets + 0.5) / (rows + 1)

    def vectors(rows: DataFrame) -> DataFrame:
        known = rows.join(F.broadcast(words), "before", "left").fillna(share, ["before_secret"])
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)

    if 0 < secrets < rows:
        forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=30, maxDepth=6, seed=5)
        judged_all = forest.fit(vectors(training)).transform(vectors(candidates))
        scored = judged_all.withColumn("score", vector_to_array("probability")[1])
    else:
        scored = candidates.withColumn("score", F.lit(share))
    return scored.select(
        F.col("id").alias(id_col), "start", F.length("finding").alias("length"), F.sha2("finding", 256).alias("finding_sha256"),
        "score", (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
