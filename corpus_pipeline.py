"""Prepare a training corpus from a folder of tables.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)`` and returns the documents
it lets through, with the columns they came with; the last returns their token ids and the text that
these decode to. ``folder`` holds the ``documents`` table and the ``labels`` that the toxicity stage
learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.exact_duplicates import exact_duplicates
from eventide.llm.joins import without
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.source_mix import mixed_documents
from eventide.llm.tokens import tokenize
from eventide.llm.toxicity import held_out_of_learning, score_toxicity
from eventide.session import save_intermediate


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    scored = score_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out_of_learning())
    return without(docs, scored.where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without(docs, exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts with a similarity of 0.8 and more."""
    return without(docs, near_duplicates(docs, percent=80).where("not kept"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return mixed_documents(docs)


def encode_and_decode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every document of the mix: its token ids and the text decoded from them.

    A null text counts as empty; repeated documents are encoded each time. The result is written here, as
    that passes long texts to Python in small batches.
    """
    return save_intermediate(tokenize(docs), "token-ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("tokens", encode_and_decode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``, each written and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = save_intermediate(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
