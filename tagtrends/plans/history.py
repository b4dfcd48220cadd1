"""Jobs over the trend history: current view, hour and range queries, exports, upkeep.

The history is append-only: each write of a minute cell adds a row with a ``version``
and readers take the latest. Jobs read the stored writes, or the catalog table that
``table`` names, such as one that a stream writes. Jobs that change a table (drop, compact,
purge, backfill) open a new one over a copy of the stored writes where none is named.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.operators import history as H
from tagtrends.operators import legacy as L
from tagtrends.operators import messages as M
from tagtrends.operators import windows as W
from tagtrends.plans import inputs
from tagtrends.plans.windows import top_window_cells
from tagtrends.session import configure, work_path
from tagtrends.sources import sinks


def open_history(spark: SparkSession, base_dir: str, table: str | None = None) -> str:
    """Create a history table (day/hour partitions) holding the stored writes; return its name."""
    table = table or f"history_{uuid.uuid4().hex[:12]}"
    H.create_history(spark, table, work_path(spark, table))
    H.append_writes(inputs.history_writes(spark, base_dir), table)
    return table


def _writes(spark: SparkSession, base_dir: str, table: str | None) -> DataFrame:
    return inputs.history_writes(spark, base_dir) if table is None else H.read_history(configure(spark), table)


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.current_cells(inputs.history_writes(spark, base_dir))


def current_history_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per minute cell: its latest write."""
    return _current(spark, base_dir)


def history_hour_scan(
    spark: SparkSession, base_dir: str, day=None, hour: int | None = None, table: str | None = None
) -> DataFrame:
    """Current cells of one hour (default: the latest stored hour), reading only its partition."""
    writes = _writes(spark, base_dir, table)
    if day is None or hour is None:
        day, hour = _latest_hour(writes)
    return H.hour_cells(writes, day, hour).select("minute", "tag", "cnt")


def _latest_hour(writes: DataFrame) -> tuple[dt.date | None, int | None]:
    latest = H.latest_cell_time(writes)
    return (None, None) if latest is None else (latest.date(), latest.hour)


def hourly_totals_from_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour and stored tag, the sum of the current minute cells."""
    return H.hourly_totals(_current(spark, base_dir))


def history_range_totals(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Ranked tag totals over cells with time in ``[start, end)``.

    Default: the six hours up to and including the latest stored cell.
    """
    writes = inputs.history_writes(spark, base_dir)
    if start is None or end is None:
        latest = H.latest_cell_time(writes) or dt.datetime(1970, 1, 1)
        end = latest + dt.timedelta(minutes=1)
        start = end - dt.timedelta(hours=6)
    return H.range_totals(writes, start, end).select("tag", "total", "rank")


def drop_history_table(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Drop the history table from the catalog and report whether it still exists."""
    table = table or open_history(spark, base_dir)
    exists = H.drop_history(spark, table)
    return spark.createDataFrame([(exists,)], "table_exists boolean")


def history_version_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells written more than once with different counts, with their current count."""
    return H.version_conflicts(inputs.history_writes(spark, base_dir))


def compact_history(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Rewrite the history to its current cells and return the table's rows afterwards."""
    table = table or open_history(spark, base_dir)
    configure(spark)
    H.compact_history(spark, table, work_path(spark, f"{table}-compacted"))
    return H.read_history(spark, table)


def purge_history_before(spark: SparkSession, base_dir: str, cutoff=None, table: str | None = None) -> DataFrame:
    """Drop days before ``cutoff`` (default: the day before the latest) and count what remains."""
    table = table or open_history(spark, base_dir)
    configure(spark)
    if cutoff is None:
        cutoff = H.latest_day(spark, table) - dt.timedelta(days=1)
    H.purge_before(spark, table, cutoff)
    current = H.current_cells(H.read_history(spark, table))
    return current.groupBy("day").agg(F.count(F.lit(1)).alias("n_cells"))


def maintain_history_table(spark: SparkSession, base_dir: str, table: str | None = None, keep_days: int = 3) -> DataFrame:
    """Nightly upkeep: expire all but the last ``keep_days`` days, compact the others, report them.

    Works on ``table`` itself, which streams may go on writing. Without one, a table that
    Spark manages is opened over the stored writes, and the expired days' files go with it.
    """
    configure(spark)
    if table is None:
        table = f"history_{uuid.uuid4().hex[:12]}"
        H.create_history(spark, table)
        H.append_writes(inputs.history_writes(spark, base_dir), table)
    H.carry_late_writes(spark, table)
    H.purge_before(spark, table, H.latest_day(spark, table) - dt.timedelta(days=keep_days - 1))
    H.compact_history(spark, table)
    return H.stored_hours(H.current_cells(H.read_history(spark, table)))


def history_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Even-minute window ends without stored cells between the first and last stored window."""
    return H.gap_report(_current(spark, base_dir))


def hour_to_date_series(spark: SparkSession, base_dir: str, day=None, hour: int | None = None) -> DataFrame:
    """Cumulative per-minute totals of each tag in one hour (default: the latest stored hour)."""
    writes = inputs.history_writes(spark, base_dir)
    if day is None or hour is None:
        day, hour = _latest_hour(writes)
    return H.hour_to_date_series(H.hour_cells(writes, day, hour))


def rising_tags_hour_over_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hourly tag total beside the tag's total of the previous hour."""
    return H.rising_tags(H.hourly_totals(_current(spark, base_dir)))


def dashboard_word_cloud(spark: SparkSession, base_dir: str, as_of=None, table: str | None = None) -> DataFrame:
    """Hour-to-date tag totals as of ``as_of`` (default: the latest cell) with word sizes."""
    writes = _writes(spark, base_dir, table)
    totals = H.hour_to_date(writes, H.latest_cell_time(writes) if as_of is None else as_of)
    return H.cloud_weights(totals).select("tag", "total", "size")


def export_hourly_points(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write each hour's tag totals as a JSON array of dataKey/dataValue points, per day."""
    points = H.hourly_points(H.hourly_totals(_current(spark, base_dir)))
    sinks.write_json(points, sinks.output_path(spark, "hourly-points", path), partition_by=("day",))
    return points.select("hour_key", "n_points", "points")


def daily_tag_trend(spark: SparkSession, base_dir: str, tag: str | None = None) -> DataFrame:
    """Per-day totals of one stored tag, or of every tag."""
    return H.daily_trend(_current(spark, base_dir), tag)


def export_wide_rows(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write current cells in the wide layout (row key and minute map) and return the export."""
    wide = L.to_wide_rows(_current(spark, base_dir))
    return sinks.write_parquet(wide, sinks.output_path(spark, "wide-rows", path))


def import_legacy_rows(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Migrate the old store's export into history cells.

    Rejected keys and cells go to a quarantine folder; the migrated cells are appended to
    the history table (a fresh one unless ``table`` is given) with their versions.
    """
    rows = inputs.legacy_rows(spark, base_dir)
    sinks.write_parquet(L.legacy_quarantine(rows), work_path(spark, "legacy-quarantine"))
    cells = sinks.write_parquet(L.import_legacy_rows(rows), work_path(spark, "legacy-cells"))
    if table is None:
        table = f"history_{uuid.uuid4().hex[:12]}"
        H.create_history(spark, table, work_path(spark, table))
    H.append_writes(cells, table)
    return cells


def legacy_rows_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys and cells of the old store's export that cannot be migrated, with a reason."""
    return L.legacy_quarantine(inputs.legacy_rows(spark, base_dir))


def unified_daily_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily tag totals over the migrated old store and the current history together."""
    legacy = L.import_legacy_rows(inputs.legacy_rows(spark, base_dir))
    both = legacy.unionByName(_current(spark, base_dir))
    return H.daily_trend(H.current_cells(both))


def reconcile_history_with_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored current cells against the top-ten cells recomputed from the message archive."""
    stored = _current(spark, base_dir).select(*H.CELL_KEY, F.col("cnt").alias("stored_cnt"))
    computed = top_window_cells(spark, base_dir).select(*H.CELL_KEY, F.col("cnt").alias("computed_cnt"))
    both = stored.join(computed, H.CELL_KEY, "full_outer")
    status = (
        F.when(F.col("stored_cnt").isNull(), "only_computed")
        .when(F.col("computed_cnt").isNull(), "only_stored")
        .when(F.col("stored_cnt") == F.col("computed_cnt"), "match")
        .otherwise("differs")
    )
    return both.withColumn("status", status)


def _start_of_first_window(time) -> Column:
    """Where the first 120-second window that ends at ``time`` or later starts."""
    return F.timestamp_seconds((F.ceil(F.unix_micros(W.utc_time(time)) / F.lit(120_000_000)) - 1) * 120)


def backfill_hashtag_history(
    spark: SparkSession, base_dir: str, start=None, end=None, table: str | None = None
) -> DataFrame:
    """Write the archive's top-ten window cells into the history table, idempotently.

    Processed windows are the 120-second windows holding at least one record of the archive
    (optionally only those ending in ``[start, end)``). After the write, the current view of
    those windows is exactly the recomputed cells: cells of processed windows that are no
    longer among the leaders get a deletion marker. Other windows are untouched, and a
    second run leaves the current view unchanged. Returns the current view of the processed
    windows.
    """
    table = table or open_history(spark, base_dir)
    messages = inputs.messages(spark, base_dir)
    if start is not None:
        messages = messages.where(F.col("ts") >= _start_of_first_window(start))
    if end is not None:
        messages = messages.where(F.col("ts") < _start_of_first_window(end))
    cells = W.top_window_cells(W.window_counts(M.message_tags(messages).select("msg_id", "ts", "tag")))
    processed = messages.select(F.window("ts", W.WINDOW).end.alias("window_end")).distinct()
    slots = processed.select(*W.cell_labels(F.col("window_end")))
    H.replace_windows(spark, table, cells, slots)
    current = H.current_cells(H.read_history(spark, table))
    return current.join(slots, ["day", "hour", "minute"], "left_semi").select(*H.CELL_KEY, "cnt")
