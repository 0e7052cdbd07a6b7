"""Ordered per-subscriber computations that stay balanced under key skew.

Windows over all records of one subscriber put them into one task. One device
can produce a large share of all records, so such devices are cut into buckets:

* :func:`assign_buckets` leaves every subscriber with at most ``split_rows``
  records whole. The records of all others are cut by calendar day, or into equal
  slices of the day (up to 1024) if one of their days is larger than that. Only
  those subscribers are listed, at most ``rows / split_rows`` of them.
* :func:`with_neighbours` gives every record the previous and/or next record
  of its subscriber (``lag``/``lead``), across bucket edges.
* :func:`with_carry` gives every record the latest earlier-or-same record of its
  subscriber that satisfies a condition (a running ``last(ignorenulls)``).
* :func:`with_running_sum` gives a running sum over the subscriber's records.

What crosses the edges of buckets is one small row per bucket of a cut subscriber,
joined to the records where they are. So records are shuffled once for any number
of ordered steps in a row, as long as nothing between them is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellflow.functions.timefn import US_PER_DAY, epoch_us
from cellflow.operators.joins import broadcast_if_small
from cellflow.session import materialize

KEY = "subscriber_id"
ORDER = ("ts", "record_id")
BUCKET = "_bucket"
# The bucket of subscribers that are not cut; earlier than any time.
WHOLE = -(1 << 62)
# Marks the bucket column of a table in which no subscriber is cut.
UNCUT = {"uncut": True}

# Records per subscriber, and per bucket, above which they are cut.
DEFAULT_SPLIT_ROWS = 500_000
# Most subscribers to cut that may be listed and broadcast; beyond it every
# subscriber is cut into hours instead.
MAX_HOT_KEYS = 200_000
MAX_SLICES = 1024


def _day_start_us(ts: str) -> Column:
    return F.floor(epoch_us(ts) / F.lit(US_PER_DAY)).cast("bigint") * F.lit(US_PER_DAY)


def _bucket_expr(ts: str, slices: Column) -> Column:
    us = epoch_us(ts)
    day0 = _day_start_us(ts)
    width = (F.lit(US_PER_DAY) / slices).cast("bigint")
    return day0 + F.floor((us - day0) / width).cast("bigint") * width


def assign_buckets(df: DataFrame, *, key: str = KEY, ts: str = "ts",
                   source: DataFrame | None = None, split_rows: int = DEFAULT_SPLIT_ROWS,
                   max_hot: int = MAX_HOT_KEYS) -> DataFrame:
    """Add ``_bucket`` (bucket start in epoch microseconds) to every row.

    ``source`` is the DataFrame counted to find subscribers to cut; it defaults
    to ``df``. Passing the raw input (a column-pruned scan) avoids computing an
    expensive ``df`` twice; its counts only need to bound those of ``df``.
    Bucket choice never changes results, only the parallelism.
    """
    src = df if source is None else source
    per_day = src.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).groupBy(
        F.col(key), _day_start_us(ts).alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    large = per_day.groupBy(key).agg(F.sum("_n").alias("_all"), F.max("_n").alias("_n")).where(F.col("_all") > F.lit(split_rows))
    hot = large.limit(max_hot + 1).collect()
    if not hot:
        return uncut(df)
    if len(hot) > max_hot:
        return df.withColumn(BUCKET, _bucket_expr(ts, F.lit(24)))
    rows = []
    for r in hot:
        slices = 1
        while slices < MAX_SLICES and slices * split_rows < r["_n"]:
            slices *= 2
        rows.append((r[key], slices))
    schema = T.StructType([T.StructField(key, df.schema[key].dataType), T.StructField("_slices", T.IntegerType())])
    hot_df = df.sparkSession.createDataFrame(rows, schema)
    bucket = F.when(F.col("_slices").isNull(), F.lit(WHOLE)).otherwise(_bucket_expr(ts, F.col("_slices")))
    return df.join(F.broadcast(hot_df), key, "left").select(*df.columns, bucket.alias(BUCKET))


def uncut(df: DataFrame) -> DataFrame:
    """All records of a subscriber in one bucket (for tables bounded by time, e.g. stays)."""
    return df.withColumn(BUCKET, F.lit(WHOLE).alias(BUCKET, metadata=UNCUT))


def is_uncut(df: DataFrame) -> bool:
    return df.schema[BUCKET].metadata == UNCUT


def together(df: DataFrame, key: str = KEY) -> list[str]:
    """The columns whose equal values an ordered step needs in one task."""
    return [key] if is_uncut(df) else [key, BUCKET]


def _record_struct(order: Sequence[str], cols: Sequence[str]) -> Column:
    names = list(dict.fromkeys([*order, *cols]))
    return F.struct(*[F.col(c) for c in names])


def _with_edges(df: DataFrame, key: str, per_bucket: list[Column], across: dict[str, Column]) -> DataFrame:
    """Add the columns ``across``, made from one row of aggregates per bucket of a cut subscriber.

    The rows are written before they are joined, so that a step's plan holds the
    steps before it once.
    """
    if is_uncut(df):
        return df
    rows = df.where(F.col(BUCKET) != WHOLE).groupBy(key, BUCKET).agg(*per_bucket)
    edges = materialize(rows.select(key, BUCKET, *[c.alias(name) for name, c in across.items()]))
    return df.join(broadcast_if_small(edges), [key, BUCKET], "left").select(*df.columns, *across)


def with_neighbours(df: DataFrame, cols: Sequence[str], *, prev: bool = True, nxt: bool = True,
                    key: str = KEY, order: Sequence[str] = ORDER,
                    prev_prefix: str = "prev_", next_prefix: str = "next_") -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>`` for each column of ``cols``.

    Neighbours are the subscriber's adjacent records in ``order`` (which must be
    unique per subscriber). The order columns are always included, so
    ``prev_<order[0]>`` is null exactly when there is no previous record.
    Requires ``_bucket`` (see :func:`assign_buckets`).
    """
    cols = list(dict.fromkeys([*order, *cols]))
    buckets = Window.partitionBy(key).orderBy(BUCKET)
    rec = _record_struct(order, cols)
    sides = [(F.lag, prev_prefix, "_before")] * prev + [(F.lead, next_prefix, "_after")] * nxt
    edge = {"_before": F.max(rec), "_after": F.min(rec)}
    edges = _with_edges(df, key, [edge[name].alias(name) for _, _, name in sides],
                        {name: step(name).over(buckets) for step, _, name in sides})
    w = Window.partitionBy(*together(df, key)).orderBy(*order)
    new_cols = {}
    for step, prefix, name in sides:
        for c in cols:
            near = step(c).over(w)
            if not is_uncut(df):
                near = F.when(step(F.lit(1)).over(w).isNull(), F.col(f"{name}.{c}")).otherwise(near)
            new_cols[prefix + c] = near
    return edges.withColumns(new_cols).drop("_before", "_after")


def with_carry(df: DataFrame, condition: str, cols: Sequence[str], out: str, *,
               key: str = KEY, order: Sequence[str] = ORDER) -> DataFrame:
    """Add ``out``: a struct of ``cols`` from the subscriber's latest record at or
    before this one (in ``order``) whose boolean column ``condition`` is true.

    Null when no such record exists. Requires ``_bucket``.
    """
    cols = list(dict.fromkeys(cols))
    earlier = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(F.col(condition), _record_struct(order, cols))).alias("_latest")
    edges = _with_edges(df, key, [latest], {"_carry": F.last("_latest", ignorenulls=True).over(earlier)})
    w = (
        Window.partitionBy(*together(df, key)).orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = F.last(F.when(F.col(condition), F.struct(*cols)), ignorenulls=True).over(w)
    if not is_uncut(df):
        found = F.coalesce(found, F.when(F.col("_carry").isNotNull(), F.struct(*[F.col(f"_carry.{c}").alias(c) for c in cols])))
    return edges.withColumn(out, found).drop("_carry")


def with_running_sum(df: DataFrame, value: str, out: str, *, key: str = KEY,
                     order: Sequence[str] = ORDER) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the subscriber's records up to and
    including this one, in ``order``. Requires ``_bucket``.
    """
    earlier = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    edges = _with_edges(df, key, [F.sum(value).alias("_s")], {"_offset": F.sum("_s").over(earlier)})
    w = (
        Window.partitionBy(*together(df, key)).orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(value).over(w)
    if not is_uncut(df):
        total = total + F.coalesce("_offset", F.lit(0))
    return edges.withColumn(out, total).drop("_offset")
