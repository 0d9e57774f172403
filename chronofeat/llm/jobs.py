"""The corpus operators bound to the tables ``documents``, ``pages``, ``benchmark`` and ``embeddings``.

Each function takes a session and the folder of the tables, works on every row, and
returns the operator's result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.llm import byte_bpe, decontamination, exact_dedup, html_text, language_id, language_model, mixing, near_dedup, substring_dedup, token_alignment, token_counts, warc, whitening
from chronofeat.session import workspace
from chronofeat.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(folds: int) -> F.Column:
    """The fold of a document: a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def _tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 0.8 of their five-word shingles."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with an index, then read every record back through it."""
    index = warc.write_archives(_table(spark, data_dir, "pages"), workspace(spark, "warc"))
    return warc.read_records(index, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the 32k piece model in ``TOKENIZER_DIR``."""
    return token_counts.token_counts(_table(spark, data_dir, "documents"), _tokenizer_file("piece_bpe_32k.model"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of the corpus' own size takes of each document, sources weighing 5, 2, 1 in turn."""
    return mixing.mix(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside one fold of three."""
    docs = _table(spark, data_dir, "documents")
    samples = language_id.language_samples(docs.where(_fold(3) != 1).select("text", "lang"))
    return language_id.predict_languages(docs, samples, language_id.MIN_MARGIN).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "accepted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more found in each document."""
    found = decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.main_texts(_table(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document in passages of twenty words or more that occur earlier in the corpus."""
    return substring_dedup.remove_repeats(_table(spark, data_dir, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model trained on those outside one fold of seven."""
    scored = language_model.score_texts(_table(spark, data_dir, "documents"), _fold(7) != 2)
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical texts; the largest id stays."""
    return exact_dedup.exact_groups(_table(spark, data_dir, "documents"), keep="largest")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document under the multilingual byte-level ranks in ``TOKENIZER_DIR``, decoded again."""
    tokens = byte_bpe.read_ranks(_tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode(_table(spark, data_dir, "documents"), tokens).withColumn("ids_sha256", F.sha2("ids", 256))
    return byte_bpe.decode(encoded, tokens).select("doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256"))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens under the byte-level and the piece tokenizer in ``TOKENIZER_DIR``, aligned and rated by the corpus."""
    byte_level = _tokenizer_file("byte_bpe_50k.json").decode()
    aligned = token_alignment.align_tokens(_table(spark, data_dir, "documents"), byte_level, _tokenizer_file("piece_bpe_32k.model"))
    folder = workspace(spark, "token-alignment")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    aligned = spark.read.parquet(folder)
    per_text = aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
    support = ["n_links", "n_best", "count_sum"]
    return (
        per_text.join(token_alignment.link_support(aligned, "row"), "row", "left")
        .select("doc_id", "n_a", "n_b", "n_groups", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in support), "groups_sha256")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings on the first 32 whitened components."""
    return whitening.whiten(_table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
