"""From raw documents to token files: filter, deduplicate, decontaminate, mix, tokenise.

Each stage takes (spark, docs, tables_dir) and returns the next stage's documents;
the last one returns an index of the token files it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.llm import decontamination, mixing, near_duplicates, quality, token_files
from bidscope.session import fresh_dir
from bidscope.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return quality.acceptable(docs)


def near_duplicate_join(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_per_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold most of a benchmark item."""
    return decontamination.without_contamination(docs, read_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    return mixing.mixed(docs)


def token_output(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token files and return each one's place in them."""
    return token_files.token_index(docs, fresh_dir(spark, "tokens"), token_files.default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicate_join),
    ("benchmark decontamination", benchmark_decontamination),
    ("mixing sources to target weights", source_mix),
    ("token-ID / binary output", token_output),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.split()[0].lower())
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
