"""Find benchmark passages in training documents through a broadcast set of word windows.

Texts are lower-cased in A-Z and cut into words of digits, letters and all characters
beyond ASCII. A benchmark item's windows are its runs of ten consecutive words; a
shorter item is one window. A place in a document whose first three words begin no window
is passed over by their hash; the others are looked up in the set of the items' windows by
the words themselves, so each hit is exact.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII characters between words.
BETWEEN = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
#: A set of windows of up to so many bytes is broadcast; a larger one is joined by a shuffle.
BROADCAST_BYTES = 200_000_000
LEAD = 3


def words(text: Column) -> Column:
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + BETWEEN, string.ascii_lowercase + " " * len(BETWEEN))
    return F.array_remove(F.split(plain, " "), "")


def _windows(of: str, length: int) -> Column:
    """Structs ``at, n, words`` for each run of ``length`` words in the array column ``of``."""
    one = lambda i: F.struct(i.alias("at"), F.lit(length).alias("n"), F.array_join(F.slice(of, i, length), " ").alias("words"))
    return F.when(F.size(of) >= length, F.transform(F.sequence(F.lit(1), F.size(of) - (length - 1)), one))


def item_windows(benchmark: DataFrame, length: int = 10, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``words, n, items``: the distinct windows of all items, each with the ids of the items that have it.

    Items without words have no window. Words of an item whose id is null are still found.
    """
    cut = benchmark.select(F.col(item_col).cast("string").alias("item"), words(F.col(text_col)).alias("w")).where(F.size("w") > 0)
    short = F.array(F.struct(F.lit(1).alias("at"), F.size("w").alias("n"), F.array_join("w", " ").alias("words")))
    return (
        cut.select("item", F.explode(F.coalesce(_windows("w", length), short)).alias("x"))
        .groupBy("x.words", "x.n")
        .agg(F.collect_set("item").alias("items"))
    )


def _possible_runs(cut: DataFrame, known: DataFrame, lengths: list[int]) -> DataFrame:
    """``doc_id, text_key, at, n, words`` where the first words are those of a window in ``known``."""
    leads = sorted({min(n, LEAD) for n in lengths})
    key = lambda n, word: F.xxhash64(F.lit(n), *(word(i) for i in range(n)))
    begun = F.split("words", " ")
    of_window = F.coalesce(*(F.when(F.least("n", F.lit(LEAD)) == n, key(n, lambda i: F.get(begun, F.lit(i)))) for n in leads))
    starts = known.select(of_window.alias("lead"), "n").distinct()
    following = F.arrays_zip(*(F.slice("w", i + 1, 2**31 - 1).alias(f"w{i}") for i in range(leads[-1])))
    places = cut.select("doc_id", "text_key", "w", F.posexplode(following).alias("before", "next"))
    keys = [key(n, lambda i: F.col(f"next.w{i}")) for n in leads]
    places = places.select("doc_id", "text_key", "w", (F.col("before") + 1).alias("at"), (F.explode(F.array(*keys)) if len(keys) > 1 else keys[0]).alias("lead"))
    return (
        places.join(F.broadcast(starts), "lead")
        .where(F.col("at") + F.col("n") - 1 <= F.size("w"))
        .select("doc_id", "text_key", "at", "n", F.array_join(F.slice("w", F.col("at"), F.col("n")), " ").alias("words"))
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    length: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, items, hits``.

    ``n_hit`` counts the words inside any occurrence of an item's window, ``items`` lists
    the items' ids as sorted strings and ``hits`` the places found (first word, counted
    from 1, and number of words). A null text has no words. Rows that repeat both id and
    text get equal results. An empty benchmark gives no hits.
    """
    known = item_windows(benchmark, length, item_col).persist()
    lengths = sorted(r.n for r in known.select("n").distinct().collect())  # at most `length` values
    small = (known.agg(F.sum(F.octet_length("words") + F.octet_length(F.array_join("items", "")) + 64)).first()[0] or 0) <= BROADCAST_BYTES
    cut = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_key"),
        words(F.col(text_col)).alias("w"),
    )
    if small:
        runs = _possible_runs(cut, known, lengths or [length])
    else:
        every = F.concat(*(F.coalesce(_windows("w", n), F.array()) for n in lengths))
        runs = cut.select("doc_id", "text_key", F.explode(every).alias("x")).select("doc_id", "text_key", "x.at", "x.n", "x.words")
    found = (
        runs
        .join(F.broadcast(known) if small else known, ["words", "n"])
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("at", "n")).alias("hits"), F.flatten(F.collect_set("items")).alias("items"))
    )
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["at"] + h["n"] - 1))))
    return (
        cut.select("doc_id", "text_key", F.size("w").cast("long").alias("n_words"))
        .join(found, ["doc_id", "text_key"], "left")
        .select(
            "doc_id",
            "n_words",
            F.when(F.col("hits").isNull(), 0).otherwise(F.size(covered)).cast("long").alias("n_hit"),
            F.coalesce(F.array_sort(F.array_distinct("items")), F.array().cast("array<string>")).alias("items"),
            F.coalesce(F.array_sort("hits"), F.array()).alias("hits"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows, with all their columns, whose id has no text with a benchmark passage."""
    hit = contamination(docs, benchmark, length, id_col, text_col).where("n_hit > 0").select(F.col("doc_id").alias(id_col))
    return docs.join(hit, id_col, "left_anti")
