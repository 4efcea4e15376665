"""Prepare a corpus for training: filter, deduplicate, decontaminate and tokenise documents.

Each stage takes what its predecessor kept. ``run`` writes the result of each
to the shared work folder, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billsight.llm.byte_bpe import encode_texts
from billsight.llm.decontamination import without_benchmark_items
from billsight.llm.ngram_join import without_near_duplicates
from billsight.llm.quality import fit_quality, statistics_table, text_score
from billsight.llm.staging import stage
from billsight.llm.substring_dedup import without_repeated_passages

# Below this chance of being good a document goes.
MIN_QUALITY = 0.5
# Documents handed to a Python worker at once. Spark's 10,000 would hold tens of MB of text, several times over.
BATCH_ROWS = "1000"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    As the first stage, it also sets the session's batch size for all of them.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    model = fit_quality(statistics_table(docs), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(text_score(model, "text") >= MIN_QUALITY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that agrees in 80 % of its 5-word shingles."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds as well."""
    return without_repeated_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return without_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into token ids, ready for training."""
    return encode_texts(docs).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
