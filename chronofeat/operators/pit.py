"""Point-in-time window aggregates of entity events at arbitrary decision times.

For a decision key (E, T) every feature only sees E's events with occurred_at <= T.
Windowed features use the half-open frame (T - w, T]; recency features look back
without bound.

Plan (skew-safe: no task ever holds one entity's whole history)
----------------------------------------------------------------
Time is cut into buckets of width B (the gcd of the feature windows, at most one
day). Bucket b holds the times in ((b - 1)B, bB], the same half-open shape as the
feature windows, so every window is a run of k = w/B buckets shifted to T.

Per-(entity, bucket) totals come from one hash aggregate, combined map-side, and
are windowed per entity over bucket numbers (rows bounded by the time span, not by
the events). A window of few buckets is added up from their totals directly. Over a
long one this would cost k additions a row, so all its frames run from the start of
their partition, which Spark evaluates in one pass:
the "middle" count over buckets b - k + 1 .. b - 1 is the running total through b - 1
minus the running total through b - k. Sums of values are never subtracted: bucket
numbers are cut into blocks of k - 1, so a middle is the end of one block and the start
of the next. Each block is summed from both ends, and a marker at the middle's first
bucket reads the sum from there to the end of its block. An unbounded frame gives the
last matching event before a bucket.

Keys that are all midnights, as those of a daily grid, are the plain case
(``_features_on_edges``): key rows and bucket totals go to their entity's task once, and
each key's windows are read off there, without a join.

Other keys may lie anywhere:

* A key on a bucket boundary (T = bB) needs nothing else: its window is exactly buckets b - k + 1 .. b, the
  middle sums plus the bucket's own total.
* A key inside a bucket splits each window exactly into three parts:

      [events of bucket(T) with t <= T]                  prefix at T
    + [all events of the buckets strictly between]       middle buckets
    + [events of bucket(T - w) with t > T - w]           suffix at T - w

  Only these keys place *markers* (one at T, one at T - w per distinct window)
  among the events; events and markers are partitioned by (entity, bucket) and
  ordered by time, and a running-sum window gives each marker its in-bucket
  prefix (the bucket total minus it is the suffix). A hot entity is spread over
  as many tasks as it has buckets. The markers of a key are regrouped by
  (entity, T) and joined with the bucket summary of bucket(T).

Features of the distinct keys are joined back to the caller's key rows, so
repeated keys and extra key columns survive.

Counts are integers, so a running total less an earlier one is exact. Values are only
ever added, never subtracted: a suffix is summed from the bucket's end, and the middle
adds up whole buckets. A value outside the window therefore has no influence on its
mean. Each value is carried as a decimal and a double that holds whatever the decimal
can't (usually 0), so usual values add up exactly and the mean's last digit, on which
fingerprints depend, is the same for any partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.functions.featureset import DAY_US, HOUR_US, FeatureSpec
from chronofeat.functions.timeutil import ceil_div, floor_div

MAX_BUCKET_US = DAY_US
#: Windows of at most this many buckets are added up bucket by bucket.
SHORT_WINDOW = 32


EXACT = "decimal(28,18)"
#: Three partial sums of this type add up without losing digits.
EXACT_SUM = "decimal(36,18)"


def exact_parts(value: Column) -> tuple[Column, Column]:
    """A double as a decimal, whose sums are exact, and a double with whatever that can't hold (usually 0)."""
    exact = value.try_cast(EXACT)
    return exact, value - F.coalesce(exact.cast("double"), F.lit(0.0))


def _total(c: str, total: Column) -> Column:
    return F.coalesce(total.cast(EXACT_SUM), F.lit(0).cast(EXACT_SUM)) if c.startswith("_s") else F.coalesce(total, F.lit(0.0 if c.startswith("_g") else 0))


def _short_middle(c: str, we, k: int) -> Column:
    return _total(c, F.sum(c).over(we.rangeBetween(1 - k, -1)))


def _middle_count(c: str, we, k: int) -> Column:
    """Total of count column ``c`` over the buckets b - k + 1 .. b - 1; for a long window the difference of two running totals."""
    if k <= SHORT_WINDOW:
        return _short_middle(c, we, k)
    upto = lambda n: F.coalesce(F.sum(c).over(we.rangeBetween(Window.unboundedPreceding, n)), F.lit(0))
    return upto(-1) - upto(-k)


def _block_part(c: str, length: int) -> Column:
    """What a row adds to the total of value column ``c`` over the ``length`` buckets before a key bucket.

    The key bucket's own row has the sum from its block's start up to it; the marker at the
    first of the ``length`` buckets has the sum from there to the end of its block.
    """
    block = Window.partitionBy("_e", floor_div(F.col("_b"), length))
    before = block.orderBy("_b").rangeBetween(Window.unboundedPreceding, -1)
    from_here = block.orderBy(F.desc("_b")).rangeBetween(Window.unboundedPreceding, 0)
    return F.when(F.col("_w").isNull(), _total(c, F.sum(c).over(before))).when(F.col("_w") == length, _total(c, F.sum(c).over(from_here)))


def bucket_width(specs: Sequence[FeatureSpec], max_bucket_us: int = MAX_BUCKET_US) -> int:
    width = max_bucket_us
    for s in specs:
        if s.window_us is not None:
            width = math.gcd(width, s.window_us)
    return width


def _measures(specs: Sequence[FeatureSpec]):
    """Distinct per-event measures needed by the specs.

    Returns (counts, sums, maxes): dicts from event type (None = any) to a column name.
    """
    counts: dict = {}
    sums: dict = {}
    maxes: dict = {}
    for s in specs:
        if s.kind in ("count", "mean"):
            counts.setdefault(s.event_type, f"_c{len(counts)}")
        if s.kind == "mean":
            sums.setdefault(s.event_type, (f"_s{len(sums)}", f"_g{len(sums)}"))
        if s.kind == "recency":
            maxes.setdefault(s.event_type, f"_m{len(maxes)}")
    return counts, sums, maxes


def _match(event_type: str | None) -> Column:
    if event_type is None:
        return F.lit(True)
    return F.col("event_type") == F.lit(event_type)


def _features_on_edges(events: DataFrame, keys: DataFrame, specs: Sequence[FeatureSpec], width: int, measures, entity_col: str, time_col: str) -> DataFrame:
    """``window_aggregates`` for keys that all lie on bucket edges.

    The keys' own columns travel with them. The rows are dealt to a fixed number of
    partitions: they compress so well that partitions merged by their size on disk would
    be many times larger in memory.
    """
    counts, sums, maxes = measures
    additive = [*counts.values(), *(c for pair in sums.values() for c in pair)]
    totals = events.groupBy("_e", "_b").agg(*[F.sum(c).alias(c) for c in additive], *[F.max(c).alias(c) for c in maxes.values()])
    at = F.unix_micros(F.col(time_col))
    off_edge = F.raise_error(F.lit("a key time is no UTC midnight")).cast("bigint")
    rest = [c for c in keys.columns if c not in (entity_col, time_col)]
    key_rows = keys.select(
        F.col(entity_col).alias("_e"),
        F.when(F.pmod(at, F.lit(width)) != 0, off_edge).otherwise(ceil_div(at, width)).alias("_b"),
        F.lit(True).alias("_key"),
        *[F.col(c).alias(f"k_{c}") for c in rest],
    )
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = totals.unionByName(key_rows, allowMissingColumns=True).repartition(parts, "_e")
    we = Window.partitionBy("_e").orderBy("_b")

    def window_sum(window_us: int, c: str) -> Column:
        return _total(c, F.sum(c).over(we.rangeBetween(1 - window_us // width, 0)))

    sums_of_keys: dict[str, Column] = {}
    outs: dict[str, Column] = {}
    for i, s in enumerate(specs):
        if s.kind == "recency":
            sums_of_keys[f"l{i}"] = F.max(maxes[s.event_type]).over(we.rangeBetween(Window.unboundedPreceding, 0))
            outs[s.name] = (F.col("_b") * F.lit(width) - F.col(f"l{i}")) / F.lit(1e6)
            outs[f"{s.name}__last"] = F.timestamp_micros(F.col(f"l{i}"))
            continue
        n = F.col(f"n{i}")
        sums_of_keys[f"n{i}"] = window_sum(s.window_us, counts[s.event_type])
        if s.kind == "count":
            outs[s.name] = n.cast("double")
            continue
        sums_of_keys[f"x{i}"], sums_of_keys[f"r{i}"] = (window_sum(s.window_us, c) for c in sums[s.event_type])
        outs[s.name] = F.when(n > 0, (F.col(f"x{i}").cast("double") + F.col(f"r{i}")) / n)
        outs[f"{s.name}__n"] = n.cast("bigint")
    own = {entity_col: F.col("_e"), time_col: F.timestamp_micros(F.col("_b") * F.lit(width))} | {c: F.col(f"k_{c}") for c in rest}
    return (
        rows.select("_e", "_b", "_key", *[f"k_{c}" for c in rest], *[x.alias(name) for name, x in sums_of_keys.items()])
        .where("_key")
        .select(*[own[c].alias(c) for c in keys.columns], *[x.alias(name) for name, x in outs.items()])
    )


def window_aggregates(
    events: DataFrame,
    keys: DataFrame,
    specs: Sequence[FeatureSpec],
    entity_col: str = "entity_id",
    time_col: str = "as_of_ts",
    max_bucket_us: int = MAX_BUCKET_US,
    midnights: bool = False,
) -> DataFrame:
    """Features of ``specs`` for every row of ``keys``.

    ``midnights`` states that every key time is a UTC midnight, which saves the work for
    other times; a key at another time is then an error.

    ``events`` needs entity_id, event_type, occurred_at and value (double, the
    payload value). Returns all key columns plus one column per spec, and for each
    mean spec ``<name>__n`` (matching events in the window) and for each recency
    spec ``<name>__last`` (the latest matching event time at or before T).
    """
    B = bucket_width(specs, max_bucket_us)
    counts, sums, maxes = _measures(specs)
    windows = sorted({s.window_us for s in specs if s.window_us is not None})
    value_windows: dict[int, set] = {}
    for s in specs:
        if s.kind == "mean":
            value_windows.setdefault(s.window_us, set()).add(s.event_type)

    t = F.unix_micros(F.col("occurred_at"))
    exact, rest = exact_parts(F.col("value"))
    ev = events.where(F.col("entity_id").isNotNull() & F.col("occurred_at").isNotNull()).select(
        F.col("entity_id").alias("_e"),
        t.alias("_t"),
        ceil_div(t, B).alias("_b"),
        *[F.when(_match(ty), F.lit(1)).alias(c) for ty, c in counts.items()],
        *[F.when(_match(ty), x).alias(c) for ty, pair in sums.items() for c, x in zip(pair, (exact, rest), strict=True)],
        *[F.when(_match(ty), t).alias(c) for ty, c in maxes.items()],
    )
    additive = [*counts.values(), *(c for pair in sums.values() for c in pair)]
    zero = {c: _total(c, F.lit(None)) for c in additive}
    if midnights and DAY_US % B == 0 and all(w // B <= SHORT_WINDOW for w in windows):
        return _features_on_edges(ev, keys, specs, B, (counts, sums, maxes), entity_col, time_col)

    kd = (
        keys.select(F.col(entity_col).alias("_e"), F.unix_micros(F.col(time_col)).alias("_at"))
        .where(F.col("_e").isNotNull() & F.col("_at").isNotNull())
        .distinct()
        .withColumn("_b", ceil_div(F.col("_at"), B))
    )
    on_edge = F.pmod(F.col("_at"), F.lit(B)) == 0
    edge = kd.where(on_edge)
    inner = kd.where(~on_edge)

    # 1. in-bucket prefixes at the markers of keys inside a bucket
    kinds = [0] + windows
    markers = inner.select(
        "_e", "_at", F.explode(F.array(*[F.lit(k).cast("bigint") for k in kinds])).alias("_k")
    ).select("_e", "_at", "_k", (F.col("_at") - F.col("_k")).alias("_t"))
    markers = markers.withColumn("_b", ceil_div(F.col("_t"), B))
    # Only events that share a bucket with a marker are sorted; a daily grid has none.
    near = ev.join(markers.select("_e", "_b").distinct(), ["_e", "_b"], "left_semi")
    u = near.unionByName(markers, allowMissingColumns=True)

    wb = Window.partitionBy("_e", "_b").orderBy("_t")
    pre = wb.rangeBetween(Window.unboundedPreceding, 0)
    # From the bucket's latest event back to those after the marker.
    post = Window.partitionBy("_e", "_b").orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, -1)
    windowed = u.select(
        "_e",
        "_b",
        "_at",
        "_k",
        *[_total(c, F.sum(c).over(pre)).alias(f"p{c}") for c in additive],
        *[_total(c, F.sum(c).over(post)).alias(f"t{c}") for c in additive],
        *[F.max(c).over(pre).alias(f"p{c}") for c in maxes.values()],
    )
    marked = windowed.where(F.col("_k").isNotNull())

    # regroup the markers of each distinct key
    parts = []
    for c in additive:
        parts.append(F.max(F.when(F.col("_k") == 0, F.col(f"p{c}"))).alias(f"p{c}"))
        for w in windows:
            parts.append(F.max(F.when(F.col("_k") == w, F.col(f"t{c}"))).alias(f"s{w}{c}"))
    for c in maxes.values():
        parts.append(F.max(F.when(F.col("_k") == 0, F.col(f"p{c}"))).alias(f"p{c}"))
    g = marked.groupBy("_e", "_at").agg(*parts).withColumn("_b", ceil_div(F.col("_at"), B))

    # 2. bucket summaries, one row per (entity, bucket) holding events or a key,
    # as a hash aggregate combined map-side (its shuffle carries one row per bucket
    # and input split, not the events), then their per-entity frames over bucket
    # numbers. The windowed stage above keeps a single consumer, so the events are
    # shuffled and sorted by (entity, bucket) once.
    summary = (
        ev.unionByName(kd.select("_e", "_b", F.col("_b").alias("_for")), allowMissingColumns=True)
        .groupBy("_e", "_b")
        .agg(
            F.max("_for").alias("_for"),
            *[_total(c, F.sum(c)).alias(c) for c in additive],
            *[F.max(c).alias(c) for c in maxes.values()],
        )
    )
    lengths = sorted({w // B - 1 for w in value_windows if w // B > SHORT_WINDOW})
    starts = kd.select("_e", F.col("_b").alias("_for")).distinct().select(
        "_e", "_for", F.explode(F.array(*[F.lit(n) for n in lengths]).cast("array<bigint>")).alias("_w")
    )
    if lengths:
        marked_summary = summary.unionByName(starts.withColumn("_b", F.col("_for") - F.col("_w")), allowMissingColumns=True)
    else:
        marked_summary = summary.withColumn("_w", F.lit(None).cast("bigint"))
    we = Window.partitionBy("_e").orderBy("_b")
    mids = {f"o{c}": F.col(c) for c in [*additive, *maxes.values()]}
    mids |= {f"m{w}{c}": _middle_count(c, we, w // B) if w // B >= 2 else zero[c] for w in windows for c in counts.values()}
    mids |= {f"q{c}": F.max(c).over(we.rangeBetween(Window.unboundedPreceding, -1)) for c in maxes.values()}
    values = {(w, c): f"m{w}{c}" for w, types in value_windows.items() for ty in sorted(types, key=str) for c in sums[ty]}

    def value_part(w: int, c: str) -> Column:
        if w // B < 2:
            return zero[c]
        return _block_part(c, w // B - 1) if w // B > SHORT_WINDOW else F.when(own, _short_middle(c, we, w // B))

    own = F.col("_w").isNull()
    parts = {name: value_part(w, c) for (w, c), name in values.items()}
    mid = marked_summary.select("_e", "_for", "_w", *[x.alias(name) for name, x in (mids | parts).items()]).where(F.col("_for").isNotNull())
    if lengths:
        mid = mid.groupBy("_e", F.col("_for").alias("_b")).agg(
            *[F.max(F.when(own, F.col(name))).alias(name) for name in mids], *[_total(c, F.sum(name)).alias(name) for (_, c), name in values.items()]
        )
    else:
        mid = mid.withColumnRenamed("_for", "_b").drop("_w")

    # 3. features of each distinct key: inside a bucket, prefix + middle + suffix;
    # on a boundary, the bucket's own total + middle. Both kinds of key meet the
    # bucket summary in one join, so the summary is computed once.
    edge_rows = edge.select("_e", "_at", "_b", F.lit(True).alias("_edge"))
    kinds_of_keys = g.withColumn("_edge", F.lit(False)).unionByName(edge_rows, allowMissingColumns=True)
    res = kinds_of_keys.join(mid, ["_e", "_b"], "inner")
    on_boundary = F.col("_edge")

    def head(c: str) -> Column:
        return F.when(on_boundary, F.col(f"o{c}")).otherwise(F.col(f"p{c}"))

    def window_sum(w: int, c: str) -> Column:
        tail = F.when(on_boundary, zero[c]).otherwise(F.col(f"s{w}{c}"))
        return head(c) + F.col(f"m{w}{c}") + tail

    outs = []
    for s in specs:
        if s.kind in ("count", "mean"):
            w = s.window_us
            n = window_sum(w, counts[s.event_type])
            if s.kind == "count":
                outs.append(n.cast("double").alias(s.name))
                continue
            exact_sum, rest_sum = (window_sum(w, c) for c in sums[s.event_type])
            outs.append(F.when(n > 0, (exact_sum.cast("double") + rest_sum) / n).alias(s.name))
            outs.append(n.cast("bigint").alias(f"{s.name}__n"))
        else:
            c = maxes[s.event_type]
            last_t = F.greatest(head(c), F.col(f"q{c}"))
            outs.append(((F.col("_at") - last_t) / F.lit(1e6)).alias(s.name))
            outs.append(F.timestamp_micros(last_t).alias(f"{s.name}__last"))
    feats = res.select("_e", "_at", *outs)

    joined = keys.withColumns(
        {"_e": F.col(entity_col), "_at": F.unix_micros(F.col(time_col))}
    ).join(feats, ["_e", "_at"], "left")
    fill = {}
    for s in specs:
        if s.kind == "count":
            fill[s.name] = F.coalesce(F.col(s.name), F.lit(0.0))
        elif s.kind == "mean":
            fill[f"{s.name}__n"] = F.coalesce(F.col(f"{s.name}__n"), F.lit(0).cast("bigint"))
    return joined.withColumns(fill).drop("_e", "_at")


def sequence_within_entity(df: DataFrame, order_cols: Sequence[str], time_col: str = "occurred_at",
                           entity_col: str = "entity_id", bucket_us: int = HOUR_US) -> DataFrame:
    """Add ``seq``: 1-based position of each row within its entity, in ``order_cols``
    order (the first of which must be ``time_col``).

    A hot entity is not numbered in one task: rows are numbered inside
    (entity, time bucket) partitions, and each bucket's offset is the running count
    of the entity's earlier buckets, computed over one small row per bucket.
    """
    b = floor_div(F.unix_micros(F.col(time_col)), bucket_us)
    staged = df.withColumn("_b", b)
    within = Window.partitionBy(entity_col, "_b").orderBy(*order_cols)
    numbered = staged.withColumn("_r", F.row_number().over(within))
    counts = staged.groupBy(entity_col, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        entity_col,
        "_b",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(entity_col).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    return (
        numbered.join(offsets, [entity_col, "_b"], "inner")
        .withColumn("seq", (F.col("_off") + F.col("_r")).cast("bigint"))
        .drop("_b", "_r", "_off")
    )
