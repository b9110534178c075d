"""Prepare a document corpus for training: filter, de-duplicate, mix and pack it, stage by stage.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` over all rows that the one before it
kept. Every stage but the last returns the columns of ``docs``; its result is stored as
Parquet, and the next stage reads it from there, so a lost executor never costs more than one stage.

An empty corpus passes through all stages. Other columns than those of ``documents`` may have any name and are kept. Null texts pass the filters as empty ones, and
mixing leaves out documents without words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgap.llm import mixing, packing, simhash, substrings, toxicity
from flowgap.llm.storage import dropping_intermediates, store
from flowgap.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity models, learned from the table ``labels``, do not call toxic."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).filter(~toxicity.held_out())
    models = toxicity.learn_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, models).filter(F.col("score") < toxicity.THRESHOLD).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier in the corpus; those with nothing left go."""
    kept = substrings.without_repeats(docs).filter("n_removed = 0 or n_removed < n_words").select("row.*")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources come close to their target weights."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training windows."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``. Only the last one's result stays stored."""
    docs = read_table(spark, data_dir, "documents")
    with dropping_intermediates(spark) as results:
        for name, stage in STAGES:
            with dropping_intermediates(spark) as made:
                docs = store(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
                results.append(made.pop())
        results.pop()
    return docs
