"""Streaming cleaning and windowed measures.

Records arrive in arrival order. :func:`clean_stream` validates, drops records
received more than ``max_lag`` after their event time, deduplicates on
(subscriber, time, cell) with watermark-bounded state and locates them with a
stream-static broadcast join. Windowed measures run on the clean record table
in append mode, so a window is emitted once the watermark passes its end, and
all state lives in the checkpoint, so a restart resumes without loss or double
counting. The last-seen table and the moves between zones are kept by replacing
what a micro-batch touches, so a replayed batch changes nothing.

Event time is carried as an instant (``_et``) made from the wall-clock
microseconds, so windows align to wall-clock hours whatever the session time
zone.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow import schemas
from cellflow.functions.timefn import US_PER_S, epoch_us, floor_ts, from_epoch_us, micros_between
from cellflow.operators import sequence as seq
from cellflow.operators.joins import broadcast_if_small
from cellflow.sources.sinks import write_by_date

EVENT_TIME = "_et"
CLEAN_COLUMNS = schemas.LOCATED_COLUMNS
# How long after its event time a record may arrive.
MAX_LAG_S = 600
# Spark's setting for merging a stream's session windows within a task before the shuffle.
MERGE_BEFORE_SHUFFLE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def file_stream_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, and a single
    file as a glob that matches only that file."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_signal_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The signals table as a stream, with the fixed record schema."""
    reader = spark.readStream.schema(schemas.SIGNALS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(file_stream_path(path))


def with_event_time(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.withColumn(EVENT_TIME, F.timestamp_micros(epoch_us(ts)))


def _wall(instant) -> F.Column:
    return from_epoch_us(F.unix_micros(instant))


def is_ahead() -> F.Column:
    """Whether a record is dated after its own arrival, as no right clock can do."""
    return micros_between("received_ts", "ts") > F.lit(MAX_LAG_S * US_PER_S)


def clean_stream(stream: DataFrame, cell_dim: DataFrame, max_lag_s: int = MAX_LAG_S, delay: str = "1 hour") -> DataFrame:
    """Validated, on-time, deduplicated and located records of a stream, with their ``received_ts``.

    The first arrival of each (subscriber, time, cell) survives. The stream's
    clock is the earlier of event time and arrival, so a record dated far in the
    future does not make on-time records count as late. A key is forgotten
    ``delay`` after the clock has passed it. That is safe because accepted records
    are at most ``max_lag_s`` behind their arrival; only a record dated in the
    future could come through twice, if it is logged again after ``delay``.
    """
    on_time = stream.where(
        F.col("subscriber_id").isNotNull() & F.col("ts").isNotNull() & F.col("cell_id").isNotNull()
        & (micros_between("ts", "received_ts") <= F.lit(int(max_lag_s) * US_PER_S))
    )
    clock = F.least(epoch_us("ts"), epoch_us("received_ts"))
    timed = on_time.withColumn(EVENT_TIME, F.timestamp_micros(clock)).withWatermark(EVENT_TIME, delay)
    unique = timed.dropDuplicatesWithinWatermark(["subscriber_id", "ts", "cell_id"])
    dim = broadcast_if_small(cell_dim.select("cell_id", "lon", "lat", "zone_id"))
    return unique.join(dim, "cell_id").select(*CLEAN_COLUMNS, "received_ts")


def run_to_table(df: DataFrame, path: str, checkpoint: str, mode: str = "append") -> None:
    """Run a streaming DataFrame over all available input into a Parquet table."""
    q = (
        df.writeStream.outputMode(mode).format("parquet")
        .option("path", path).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()


def run_batches(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand all available input to ``write``, one micro-batch after another."""
    q = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def read_clean_stream(spark: SparkSession, path: str) -> DataFrame:
    """The clean record table written by :func:`clean_stream`, read as a stream."""
    schema = spark.read.parquet(path).schema
    return with_event_time(spark.readStream.schema(schema).parquet(path))


def _window_agg(df: DataFrame, key: str, window: str, slide: str | None, exact: bool) -> DataFrame:
    """Counts per window and ``key``. Exact counts of subscribers take two steps, per
    subscriber and then per key, so no set of subscribers is ever held in one place.
    For approximate counts the records of a key and hour are brought together first,
    so that a window gets its sketch from few tasks instead of one from every task."""
    w = F.window(EVENT_TIME, window, slide) if slide else F.window(EVENT_TIME, window)
    if exact:
        per_sub = df.groupBy(w.alias("_w"), key, "subscriber_id").agg(F.count(F.lit(1)).alias("_n"))
        out = per_sub.groupBy("_w", key).agg(F.sum("_n").alias("n_records"), F.count("subscriber_id").alias("n_subscribers"))
    else:
        near = df.select(EVENT_TIME, key, "subscriber_id").repartition(key, F.floor(F.unix_seconds(EVENT_TIME) / 3600))
        out = near.groupBy(w.alias("_w"), key).agg(
            F.count(F.lit(1)).alias("n_records"), F.approx_count_distinct("subscriber_id", 0.02).alias("n_subscribers_approx"))
    return out.select(
        _wall(F.col("_w.start")).alias("window_start"), _wall(F.col("_w.end")).alias("window_end"), key,
        *[c for c in out.columns if c not in ("_w", key)],
    )


def _last_value(closed: DataFrame, col: str):
    """The latest end among the rows the stream has already emitted (or None)."""
    return closed.agg(F.max(col)).first()[0]


def _after(df: DataFrame, col: str, bound) -> DataFrame:
    """Rows whose ``col`` lies after ``bound``: those the stream has not closed."""
    if bound is None:
        return df
    return df.where(F.col(col) > F.lit(bound).cast("timestamp_ntz"))


def windowed_counts(spark: SparkSession, clean_path: str, out_path: str, checkpoint: str, *,
                    key: str = "zone_id", window: str = "1 hour", slide: str | None = None,
                    exact: bool = True, delay: str = "1 hour") -> DataFrame:
    """Records and distinct subscribers per window and ``key`` over the clean table.

    The stream emits each window once final. At the end of a finite input the
    windows the watermark has not closed yet are computed from the same clean
    table in batch and added, so the result covers every window exactly once.
    Records dated in the future would close windows too early. The stream leaves
    them out, and the few windows that hold any are counted in batch as well.
    """
    stream = read_clean_stream(spark, clean_path).where(F.col(key).isNotNull() & ~is_ahead()).withWatermark(EVENT_TIME, delay)
    run_to_table(_window_agg(stream, key, window, slide, exact), out_path, checkpoint)
    closed = spark.read.parquet(out_path)
    last = _last_value(closed, "window_end")
    rows = with_event_time(spark.read.parquet(clean_path)).where(F.col(key).isNotNull())
    batch = rows
    if last is not None:  # windows that are still open hold no older records
        batch = batch.where(F.col("ts") >= F.lit(last).cast("timestamp_ntz") - F.expr(f"INTERVAL {window}"))
    out = closed.unionByName(_after(_window_agg(batch, key, window, slide, exact), "window_end", last))
    ahead = _window_agg(rows.where(is_ahead()), key, window, slide, exact).select("window_start", key)
    if last is None or ahead.isEmpty():
        return out
    again = _window_agg(rows, key, window, slide, exact).join(ahead, ["window_start", key], "left_semi")
    return out.join(ahead, ["window_start", key], "left_anti").select(*out.columns).unionByName(again)


def cell_sessions(spark: SparkSession, clean_path: str, out_path: str, checkpoint: str,
                  gap_s: int = 3600, delay: str = "1 hour") -> DataFrame:
    """Activity sessions per subscriber and cell: records less than ``gap_s``
    apart share a session, which ends ``gap_s`` after its last record.

    Session windows join records whose gap is at most the window gap, and
    streaming keeps event time in milliseconds, so the window gap is one
    millisecond short of ``gap_s`` (record times are whole seconds). Closed
    sessions come from the stream, still-open ones from the batch tail.

    A device can send a large share of all records from one cell. Both ways put
    its records together before they are shuffled: the stream merges sessions
    within each task, and the batch joins the records of each stretch of ``gap_s``
    seconds, which always share a session.
    """
    gap = f"{int(gap_s) - 1} seconds 999 milliseconds"

    def sessions(df: DataFrame, window: F.Column, first: str, last: str, n: F.Column) -> DataFrame:
        out = df.groupBy("subscriber_id", "cell_id", window.alias("_s")).agg(
            F.min(first).alias("session_start"), F.max(last).alias("_last"), n.alias("n_records")
        )
        # Start and end come from the records, not the window column, so a later
        # filter on them cannot be pushed below the merging of sessions.
        end = F.timestamp_add("SECOND", F.lit(int(gap_s)), F.col("_last"))
        return out.select("subscriber_id", "cell_id", "session_start", end.alias("session_end"), "n_records")

    def sessions_of_table(df: DataFrame) -> DataFrame:
        stretch = F.floor(epoch_us("ts") / F.lit(int(gap_s) * US_PER_S))
        runs = df.groupBy("subscriber_id", "cell_id", stretch.alias("_stretch")).agg(
            F.min(EVENT_TIME).alias(EVENT_TIME), F.min("ts").alias("_from"), F.max("ts").alias("_to"),
            F.count(F.lit(1)).alias("_n"))
        # The window of a stretch ends one gap after its last record.
        length = (micros_between("_from", "_to") + F.lit(int(gap_s) * US_PER_S - 1000)) / F.lit(US_PER_S)
        window = F.session_window(EVENT_TIME, F.make_interval(secs=length.cast("decimal(18,6)")))
        return sessions(runs, window, "_from", "_to", F.sum("_n"))

    stream = read_clean_stream(spark, clean_path).where(~is_ahead()).withWatermark(EVENT_TIME, delay)
    merged = sessions(stream, F.session_window(EVENT_TIME, gap), "ts", "ts", F.count(F.lit(1)))
    before = spark.conf.get(MERGE_BEFORE_SHUFFLE, "false")
    spark.conf.set(MERGE_BEFORE_SHUFFLE, "true")
    try:
        run_to_table(merged, out_path, checkpoint)
    finally:
        spark.conf.set(MERGE_BEFORE_SHUFFLE, before)
    closed = spark.read.parquet(out_path)
    rows = with_event_time(spark.read.parquet(clean_path))
    key = ["subscriber_id", "cell_id"]

    def sessions_at(some: DataFrame) -> DataFrame:
        """All sessions of the subscribers and cells that ``some`` records have."""
        return sessions_of_table(rows.join(broadcast_if_small(some.select(*key).distinct()), key, "left_semi"))

    # Only where there are records within a gap of the last closed end can a session be open.
    last = _last_value(closed, "session_end")
    still = sessions_of_table(rows) if last is None else _after(
        sessions_at(_after(rows, "ts", last - dt.timedelta(seconds=int(gap_s)))), "session_end", last)
    out = closed.unionByName(still)
    # The stream leaves out records dated in the future; where there are any, all sessions are counted in batch.
    ahead = rows.where(is_ahead()).select(*key).distinct()
    if ahead.isEmpty():
        return out
    return out.join(ahead, key, "left_anti").select(*out.columns).unionByName(sessions_at(ahead))


LAST_SEEN_COLUMNS = ["subscriber_id", "ts", "cell_id", "zone_id", "record_id"]
# Every so many batches the whole last-seen table is written instead of its changes.
COMPACT_EVERY = 20


def _latest(records: DataFrame) -> DataFrame:
    """Each subscriber's record with the largest ts, then record_id."""
    top = F.max(F.struct("ts", "record_id", "cell_id", "zone_id")).alias("_l")
    return records.groupBy("subscriber_id").agg(top).select("subscriber_id", "_l.*").select(*LAST_SEEN_COLUMNS)


def read_last_seen(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The last-seen table: its newest whole copy and the changes since then."""
    log = spark.read.parquet(path)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    newest = log.agg(F.max("batch_id")).first()[0] or 0
    return _latest(log.where(F.col("batch_id") >= newest - newest % COMPACT_EVERY))


def last_seen(spark: SparkSession, clean_path: str, out_path: str, checkpoint: str) -> DataFrame:
    """Each subscriber's latest record (largest ts, then record_id), kept by upsert.

    Every micro-batch writes the latest records that it brought into a folder of
    its own, which a replay replaces, and every ``COMPACT_EVERY``-th writes the
    whole table, so reading never goes back further. A late older record never
    replaces a newer one, and the stream keeps no state per subscriber.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        changes = _latest(batch)
        if batch_id and batch_id % COMPACT_EVERY == 0:
            changes = _latest(changes.unionByName(read_last_seen(batch.sparkSession, out_path, before=batch_id)))
        changes.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    run_batches(read_clean_stream(spark, clean_path), upsert, checkpoint)
    return read_last_seen(spark, out_path)


def _zone_moves(records: DataFrame, max_gap_s: int) -> DataFrame:
    """Moves between zones per hour over located records, ordered by time, then cell."""
    n = seq.with_neighbours(seq.assign_buckets(records), ["zone_id"], nxt=False, order=("ts", "cell_id"))
    moves = n.where((F.col("prev_zone_id") != F.col("zone_id"))
                    & (micros_between("prev_ts", "ts") <= F.lit(int(max_gap_s) * US_PER_S)))
    per_sub = moves.groupBy(floor_ts("ts", 3600).alias("hour_ts"), F.col("prev_zone_id").alias("from_zone"),
                            F.col("zone_id").alias("to_zone"), "subscriber_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_sub.groupBy("hour_ts", "from_zone", "to_zone").agg(
        F.sum("_n").alias("n_moves"), F.count(F.lit(1)).alias("n_subscribers"))


def live_zone_moves(spark: SparkSession, signals_path: str, cell_dim: DataFrame, out_path: str, checkpoint: str,
                    max_gap_s: int = 3600, max_files_per_trigger: int | None = None) -> DataFrame:
    """People moving between zones each hour, kept current from the record stream.

    A move is a subscriber's record and the next one in another zone at most
    ``max_gap_s`` later. ``out_path`` receives the clean records (``records``, a
    folder per micro-batch) and the counts (``moves``, a folder per hour). Late
    records can change moves already counted, so each micro-batch counts the
    hours that its records can touch again, from the stored records around them.
    Both steps replace what an interrupted run left, so a run with the same two
    folders goes on where the last one stopped. An hour counted without any move
    holds one row with ``n_moves`` 0, which the result leaves out.
    """
    records_path, moves_path = f"{out_path}/records", f"{out_path}/moves"
    hour_us = 3600 * US_PER_S

    def count_again(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch has adaptive execution off, and without it each hour would get a
        # file from every task. So all but the first write runs in the caller's session.
        batch.select("subscriber_id", "ts", "cell_id", "zone_id").write.mode("overwrite").parquet(
            f"{records_path}/batch_id={batch_id}")
        stored = spark.read.parquet(records_path)
        first, last = stored.where(F.col("batch_id") == batch_id).agg(
            F.min(epoch_us("ts")), F.max(epoch_us("ts"))).first()
        if first is None:
            return
        first, last = first // hour_us, (last + int(max_gap_s) * US_PER_S) // hour_us
        us = epoch_us("ts")
        around = stored.where((us >= first * hour_us - int(max_gap_s) * US_PER_S) & (us < (last + 1) * hour_us))
        hour = F.floor(epoch_us("hour_ts") / F.lit(hour_us)).cast("bigint")
        moves = _zone_moves(around.drop("batch_id"), max_gap_s).withColumn("hour", hour).where(F.col("hour") >= first)
        hours = spark.range(first, last + 1).select(
            from_epoch_us(F.col("id") * hour_us).alias("hour_ts"), F.lit(0).cast("bigint").alias("n_moves"),
            F.col("id").alias("hour"))
        write_by_date(moves.unionByName(hours, allowMissingColumns=True), moves_path, date_col="hour")

    located = clean_stream(read_signal_stream(spark, signals_path, max_files_per_trigger), cell_dim)
    run_batches(located.where(F.col("zone_id").isNotNull()), count_again, checkpoint)
    return spark.read.parquet(moves_path).where(F.col("n_moves") > 0).select(
        "hour_ts", "from_zone", "to_zone", "n_moves", "n_subscribers")


def late_records(spark: SparkSession, signals_path: str, out_path: str, checkpoint: str,
                 max_lag_s: int = 600, delay: str = "1 hour") -> DataFrame:
    """Records arriving more than ``max_lag_s`` after their event time, per hour
    of arrival: count, largest delay (whole seconds) and distinct subscribers.

    An hour is written once the stream has moved ``delay`` beyond it, and its
    state is dropped then. Hours still open at the end of the input are counted
    from the records received since the last written hour.
    """
    lag = micros_between("ts", "received_ts")

    def hourly(records: DataFrame, watermark: bool) -> DataFrame:
        late = with_event_time(records.where(F.col("ts").isNotNull() & (lag > F.lit(int(max_lag_s) * US_PER_S))),
                               "received_ts").withColumn("_lag", lag)
        late = late.withWatermark(EVENT_TIME, delay) if watermark else late
        per_sub = late.groupBy(F.window(EVENT_TIME, "1 hour").alias("_w"), "subscriber_id").agg(
            F.count(F.lit(1)).alias("_n"), F.max("_lag").alias("_lag"))
        return per_sub.groupBy("_w").agg(
            F.sum("_n").alias("n_late"), F.floor(F.max("_lag") / F.lit(US_PER_S)).cast("bigint").alias("max_lag_s"),
            F.count("subscriber_id").alias("n_subscribers"),
        ).select(_wall(F.col("_w.start")).alias("hour_ts"), "n_late", "max_lag_s", "n_subscribers")

    run_to_table(hourly(read_signal_stream(spark, signals_path), True), out_path, checkpoint)
    closed = spark.read.parquet(out_path)
    last = _last_value(closed, "hour_ts")
    received = _after(spark.read.schema(schemas.SIGNALS).parquet(signals_path), "received_ts", last)
    return closed.unionByName(_after(hourly(received, False), "hour_ts", last))


def run_clean(spark: SparkSession, signals_path: str, cell_dim: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Run the cleaning stream into the clean record table and return the table."""
    run_to_table(clean_stream(read_signal_stream(spark, signals_path), cell_dim), out_path, checkpoint)
    return spark.read.parquet(out_path).select(*CLEAN_COLUMNS)
