"""Prepares a text corpus for training: from raw documents to token ids.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``. All but the last return the columns of
``documents``. ``run`` applies all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlscope.llm.bpe import encoded, read_vocabulary
from crawlscope.llm.jobs import GOOD, MIX_LEVELS, MIX_WEIGHTS, held_out, vocabulary_path
from crawlscope.llm.mixing import mix_sources
from crawlscope.llm.passages import remove_repeated_passages
from crawlscope.llm.quality import quality_score, train_quality
from crawlscope.llm.simhash import simhash_groups
from crawlscope.llm.stored import stored
from crawlscope.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    return docs.filter(quality_score(F.col("text"), train_quality(docs, labels)) >= GOOD)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Ids may be missing or repeated, so rows are told apart by a stored number of their own.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    numbered = rows.select(F.col("_row").alias("doc_id"), "text")
    groups = simhash_groups(numbered, shingle=3, max_bits=2).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    dropped = stored(groups.join(first, "_row", "left_anti").select("_row"), "near-copies")
    # The texts move only if the dropped rows are many.
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with no words left go."""
    cut = remove_repeated_passages(docs, window=13).filter("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Nine tenths of the words, taken from the sources by weight, each document at most once."""
    return mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS, share=0.9, epochs=1).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids."""
    ids = encoded(F.col("text"), read_vocabulary(vocabulary_path()))
    return docs.withColumn("ids", ids).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_near_copies),
    ("passages", cut_repeated_passages),
    ("mix", mix_to_weights),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of the documents that all stages keep."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
