"""Mix sources to target weights by drawing fixed-length blocks of words.

The words of each source are laid end to end and cut into blocks of a fixed length.
A source's target says how many blocks the mix takes from it; each taken block is a
slot. The slots of a source fall to the output shards by a multinomial draw. Slot k of
a source reads the block that a pseudorandom permutation of the source's block numbers
gives for k; a source that must be repeated starts over with a new permutation, so no
block is used a second time before all others were used once. Slots and blocks meet in
a join on the block number, which gives each slot its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Slots that one row of the expanding step makes.
CHUNK = 4096
#: Primes that step through a source's blocks; the second serves sources whose block count the first divides.
STEPS = (2147483647, 2147483629)


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id, source, size``: the number of words in each text, 0 for null."""
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """``source, rank, source_size, target``: the words that the mix takes from each source.

    Sources in code point order, null last, take the weights in turn, again and again,
    and share the corpus size by them. A target stops at ``max_repeats`` times its
    source's size; what is above goes to the others by weight until none is above.
    That end state fills all sources to one common level of target per weight, which
    the running sums over the sources, ordered by the level at which each is full, give
    directly. The windows see one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = per_source.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    listed = F.array(*[F.lit(float(w)) for w in weights])
    weighted = ranked.withColumn("weight", F.element_at(listed, F.pmod("rank", F.lit(len(weights))) + 1)).withColumn(
        "cap", F.col("source_size") * F.lit(float(max_repeats))
    )
    everything = Window.partitionBy()
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    levels = (
        weighted.withColumn("total", F.sum("source_size").over(everything))
        .withColumn("full", F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap"))
        .withColumn("open", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("full")) / F.col("open"))
    )
    reached = F.max(F.when(F.col("cap") / F.col("weight") >= F.col("level"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.least("cap", reached * F.col("weight"))).select(
        "source", "rank", "source_size", "target"
    )


def _permuted(k: Column, n: Column, seed: Column) -> Column:
    """The place of k under a permutation of 0 .. n-1: a step that has no factor in common with n, and an offset."""
    first, second = (F.lit(p).cast("long") for p in STEPS)
    step = F.when(n % first != 0, first).otherwise(second)
    return F.pmod(step.cast("decimal(18,0)") * k.cast("decimal(18,0)") + F.pmod(seed, n).cast("decimal(18,0)"), n.cast("decimal(18,0)")).cast("long")


def draw_slots(targets: DataFrame, block_words: int = 512, shard_slots: int = 65536, seed: int = 7) -> DataFrame:
    """``source, rank, slot, shard, block, slot_words``: which block each slot of the mix reads, and how many of its words.

    A source's slots add up to its target, rounded to whole words: only the last slot
    may stop inside its block. The short block at a source's end always comes last.
    """
    size, want = F.col("source_size"), F.round("target").cast("long")
    plan = (
        targets.where("source_size > 0 and round(target) > 0")
        .withColumn("blocks", F.ceil(size / block_words))
        .withColumn("rounds", F.floor(want / size))
        .withColumn("rest", want - F.col("rounds") * size)
        .withColumn("slots", F.col("rounds") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
        .withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_slots))
    )
    chunks = plan.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / CHUNK))))
    first = F.col("chunk") * CHUNK
    slots = (
        chunks.repartition("rank", "chunk")
        .withColumn("slot", F.explode(F.sequence(first, F.least(first + CHUNK, F.col("slots")) - 1)))
        .withColumn("round", F.floor(F.col("slot") / F.col("blocks")))
        .withColumn("k", F.col("slot") - F.col("round") * F.col("blocks"))
    )
    whole = F.col("blocks") - 1
    available = F.when(F.col("round") < F.col("rounds"), size).otherwise(F.col("rest"))
    return slots.select(
        "source",
        "rank",
        "slot",
        F.pmod(F.xxhash64(F.lit(seed), "rank", "slot"), F.col("shards")).alias("shard"),
        F.when(F.col("k") < whole, _permuted(F.col("k"), whole, F.xxhash64(F.lit(seed + 1), "rank", "round")))
        .otherwise(whole)
        .alias("block"),
        F.least(F.lit(block_words), available - F.col("k") * block_words).cast("long").alias("slot_words"),
    )


def source_blocks(docs: DataFrame, targets: DataFrame, block_words: int = 512, spread: int = 1024, texts: bool = True) -> DataFrame:
    """``rank, block, parts``: each source's words in blocks, from the columns ``doc_id, source, text``.

    A part is what a block has of one document: ``first_word, doc_id, n_words`` and, with ``texts``, ``text``.
    Documents follow one another by a hash of their id, then by id. Running sums are
    taken within ``spread`` parts of each source and then over the parts, so a source
    with a third of all documents is not summed in one task.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key")  # equal for null sources
    placed = (
        docs.select("doc_id", *(["text"] if texts else []), key, F.xxhash64("text").alias("text_key"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"))
        .where("size > 0")
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(spread)))
    )
    over_parts = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    starts = (
        placed.groupBy("key", "part")
        .agg(F.sum("size").alias("part_size"))
        .withColumn("part_start", F.sum("part_size").over(over_parts) - F.col("part_size"))
        .join(targets.select(key, "rank"), "key")
        .drop("part_size")
    )
    inside = Window.partitionBy("key", "part").orderBy("doc_id", "size", "text_key").rowsBetween(Window.unboundedPreceding, 0)
    begun = (
        placed.withColumn("within", F.sum("size").over(inside) - F.col("size"))
        .join(starts, ["key", "part"])
        .withColumn("start", F.col("part_start") + F.col("within"))
        .withColumn("end", F.col("start") + F.col("size"))
    )
    if texts:
        begun = begun.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))

    def cut(block: Column) -> Column:
        first = F.greatest(F.col("start"), block * block_words)
        n = F.least(F.col("end"), (block + 1) * block_words) - first
        words = F.slice("words", (first - F.col("start") + 1).cast("int"), n.cast("int"))
        text = [F.array_join(words, " ").alias("text")] if texts else []
        return F.struct(block.alias("block"), F.struct((first - block * block_words).alias("first_word"), "doc_id", n.alias("n_words"), *text).alias("piece"))

    numbers = F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))
    return (
        begun.select("rank", F.explode(F.transform(numbers, cut)).alias("cut"))
        .groupBy("rank", F.col("cut.block").alias("block"))
        .agg(F.sort_array(F.collect_list("cut.piece")).alias("parts"))
    )


def mixed_blocks(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
    block_words: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mix, one row per slot: ``shard, source, slot, n_words, text, documents``.

    ``text`` has the words of the slot's block with one space between them, and
    ``documents`` lists the ``doc_id, n_words`` that they come from, in order. Each source
    has as many words in all rows as its target, so a block of a source that must be
    repeated stands in several slots. Null sources form one source. The draw depends only
    on the rows, so reruns agree.
    """
    given = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    targets = source_targets(document_sizes(given), weights, max_repeats)

    def shortened(part: Column) -> Column:
        n = F.least(part["n_words"], F.col("slot_words") - part["first_word"])
        text = F.when(n == part["n_words"], part["text"]).otherwise(F.array_join(F.slice(F.split(part["text"], " "), 1, n.cast("int")), " "))
        return F.struct(part["doc_id"].alias("doc_id"), n.alias("n_words"), text.alias("text"))

    used = F.transform(F.filter("parts", lambda part: part["first_word"] < F.col("slot_words")), shortened)
    return (
        source_blocks(given, targets, block_words)
        .join(draw_slots(targets, block_words), ["rank", "block"])
        .select("shard", "source", "slot", F.col("slot_words").alias("n_words"), used.alias("used"))
        .select(
            "shard",
            "source",
            "slot",
            "n_words",
            F.array_join("used.text", " ").alias("text"),
            F.transform("used", lambda part: F.struct(part["doc_id"].alias("doc_id"), part["n_words"].alias("n_words"))).alias("documents"),
        )
    )


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
    block_words: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, taken``.

    ``taken`` counts the words that ``mixed_blocks`` has of the document, repeats included;
    it is at most ``max_repeats`` times its size. Null sources form one source, texts
    that are null or have no words take part with size 0. The draw depends only on the
    rows, so reruns agree. Rows repeated with one id share the words taken from that id
    evenly in proportion to their sizes. An empty table gives an empty result.
    """
    given = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    sizes = document_sizes(given)
    targets = source_targets(sizes, weights, max_repeats)
    parts = (
        source_blocks(given, targets, block_words, texts=False)
        .join(draw_slots(targets, block_words), ["rank", "block"])
        .select("slot_words", F.inline("parts"))
        .where("first_word < slot_words")
    )
    taken = parts.groupBy("doc_id").agg(F.sum(F.least(F.col("n_words"), F.col("slot_words") - F.col("first_word"))).alias("words"))
    copies = sizes.groupBy("doc_id").agg(F.sum("size").alias("id_size"))
    return (
        sizes.join(copies.join(taken, "doc_id", "left"), "doc_id")
        .join(targets.select(F.col("source").alias("s"), "source_size", "target"), F.col("source").eqNullSafe(F.col("s")))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            F.coalesce(F.floor(F.col("words") * F.col("size") / F.col("id_size")), F.lit(0)).cast("long").alias("taken"),
        )
    )
