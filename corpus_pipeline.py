"""The training corpus pipeline: from raw documents to the blocks of text of a mix.

``run`` applies the stages to the table ``documents`` in turn. Each stage's result is
written to the shared checkpoint folder and read again, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.llm import decontamination, exact_dedup, language_id, mixing, near_dedup
from chronofeat.session import workspace
from chronofeat.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is told without a tie; those without letters go."""
    samples = language_id.language_samples(docs.select("text", "lang"))
    accepted = language_id.predict_languages(docs, samples, language_id.MIN_MARGIN).where("accepted").select("doc_id")
    return docs.join(accepted, "doc_id", "left_semi")


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return exact_dedup.drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_dedup.drop_near_copies(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix of the documents' sources: blocks of text by output shard and slot."""
    return mixing.mixed_blocks(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("source mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's blocks: ``shard, source, slot, n_words, text`` and the ``documents`` they come from."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = workspace(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
