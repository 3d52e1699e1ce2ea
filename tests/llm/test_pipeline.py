from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_works_on_what_the_one_before_kept(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "near_copies", "passages", "mix", "tokens"]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables).cache()
        kept = [r.doc_id for r in docs.select("doc_id").collect()]
        assert len(set(kept)) == len(kept) and set(kept) <= ids and len(kept) > 0.5 * len(ids), name
        assert docs.columns[: len(columns)] == columns
        ids = set(kept)
    assert {"ids", "n_tokens"} <= set(docs.columns) and docs.filter("n_tokens <> size(ids)").count() == 0


def test_rows_with_missing_or_repeated_ids_are_judged_too(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    ids = lambda df: sorted(r.doc_id for r in df.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id")).collect())

    good = ids(corpus_pipeline.keep_good_texts(spark, docs, tables))
    assert len(good) < docs.count()
    assert ids(corpus_pipeline.keep_good_texts(spark, docs.union(nameless), tables)) == [-1] * len(good) + good

    single = ids(corpus_pipeline.keep_one_of_near_copies(spark, docs, tables))
    assert ids(corpus_pipeline.keep_one_of_near_copies(spark, nameless.union(docs).union(docs), tables)) == single
    assert ids(corpus_pipeline.keep_one_of_near_copies(spark, nameless, tables)) == [-1] * len(single)
