"""Exact duplicate groups by a tree merge of digest runs.

Every row is reduced to a digest of its text. The digests start out in many small
runs; each round merges a fixed number of neighbouring runs and keeps, for every
digest, only the surviving identifier and the number of copies. A text that makes up
a third of the corpus therefore shrinks to one row per run in the first round, and no
round ever gathers the copies themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["text_sha256", "n_bytes", "check"]


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.sha2(text, 256).alias("text_sha256"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.xxhash64(text).alias("check"),
    )


def exact_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    runs: int = 512,
    fan_in: int = 8,
) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical; a null text counts as empty, so null and empty
    texts form one group. ``keep`` picks the ``smallest`` or ``largest`` id of a group.
    Copies are recognised by SHA-256 and verified by byte length and a second hash.
    Rows repeated with the same id count as copies and share that id's fate. An empty
    table gives an empty result; other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    pick = F.min if keep == "smallest" else F.max
    rows = _digests(docs, id_col, text_col)
    merged = (
        rows.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
        .groupBy("run", *KEY)
        .agg(pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("run", *KEY)
            .agg(pick("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
    return rows.join(merged.drop("run"), KEY).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The input rows, with all their columns, whose id stays in its group."""
    kept = exact_groups(docs, id_col, text_col, keep).where("kept").select(F.col("doc_id").alias(id_col))
    return docs.join(kept.distinct(), id_col, "left_semi")
