"""Each operator applied to its table, as functions of ``(spark, tables_dir)``.

Long texts, passages and token lists come back as digests, so that results of different
runs and engines can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlscope.llm.bpe import encoded_and_decoded, read_vocabulary
from crawlscope.llm.fill_middle import fill_in_middle, original_text
from crawlscope.llm.main_text import main_texts
from crawlscope.llm.mixing import mix_sources
from crawlscope.llm.nearest import top_products
from crawlscope.llm.passages import remove_repeated_passages
from crawlscope.llm.quality import score_quality, train_quality
from crawlscope.llm.runs import collapse_runs
from crawlscope.llm.simhash import simhash_groups
from crawlscope.llm.small_world import nearest_neighbours
from crawlscope.llm.stored import new_folder
from crawlscope.llm.toxicity import toxicity
from crawlscope.llm.vector_groups import vector_groups
from crawlscope.llm.warc import read_records, sha1_base32, write_pages
from crawlscope.sources.tables import read_table

#: White space between words, as a regular expression.
GAPS = r"[\x20\x09-\x0D]+"

#: Lowest quality score of a text worth keeping.
GOOD = 0.3

#: The tree of sources: kind of text by its length, then language, then source.
MIX_LEVELS = {
    "domain": "case when length(text) >= 8000 then 'long' when length(text) >= 500 then 'article' else 'note' end",
    "language": "lang",
    "source": "source",
}
#: Long texts and articles are worth more than notes, and no language should drown the others.
MIX_WEIGHTS = {"domain": {"long": 3.0, "article": 5.0, "note": 1.0}, "language": {"en": 3.0}}


def vocabulary_path() -> str:
    """The byte-level vocabulary of the token jobs, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure on: a fifth, by checksum."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words lie in 13-word passages of earlier documents, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), GAPS, " "))
    return remove_repeated_passages(docs, window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256")
    )


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the smallest document of its near-copy group."""
    docs = read_table(spark, tables_dir, "documents")
    return simhash_groups(docs, shingle=3, max_bits=2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how likely it is toxic and which sentences are, learned from the labels not held out."""
    labels = read_table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    return toxicity(read_table(spark, tables_dir, "documents"), labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_sentences",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how likely it is of good quality, learned from the labels not held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    return score_quality(docs, train_quality(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a training mix of as many words as the corpus takes, and in which epochs."""
    docs = read_table(spark, tables_dir, "documents").withColumn("domain", F.expr(MIX_LEVELS["domain"]))
    mixed = mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS, share=1.0, epochs=4)
    return mixed.select("doc_id", "epoch", "domain", "lang", "source", "n_tokens")


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number and a digest of its token ids, and a digest of the text decoded from them."""
    vocabulary = read_vocabulary(vocabulary_path())
    both = encoded_and_decoded(F.col("text"), vocabulary).alias("both")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", both).select("doc_id", "both.ids", "both.text")
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding, how many others are near duplicates of it and the smallest id of its group."""
    return vector_groups(read_table(spark, tables_dir, "embeddings"), similarity=0.95, recall=0.99)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, its record in new WARC archives of all pages, as read back from them."""
    path = new_folder(spark, "warc")
    write_pages(read_table(spark, tables_dir, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    first = F.col("record_type") == "response"
    return read_records(spark, path).select(
        page("record_id").alias("page_id"),
        F.when(first, F.octet_length("payload")).otherwise(F.col("http_length")).cast("long").alias("payload_bytes"),
        F.when(first, sha1_base32(F.col("payload"))).otherwise(F.replace("payload_digest", F.lit("sha1:"), F.lit(""))).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, the text of its article and its length."""
    return main_texts(read_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its fill-in-the-middle example and the text rebuilt from it, as digests."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    back = original_text(F.col("example"), F.col("form"))
    return fill_in_middle(docs, seed=1, plain=10, suffix_first=20).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("example", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"),
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text), its number of periodic runs, the longest, and digests of all runs and of the text without their repeats."""
    found = collapse_runs(docs.select("doc_id", "text"), least=12)
    by_length = F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    top = found.withColumn("top", F.array_max(by_length)).withColumn("listed", F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), GAPS, " "))
    return top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2(kept, 256).alias("collapsed_sha256"),
    )


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest others of every hundredth embedding, by Euclidean distance."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
