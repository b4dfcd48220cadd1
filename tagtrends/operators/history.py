"""The trend history: an append-only table of minute cells.

A cell is ``(day, hour, minute, tag)``; every write appends ``cnt`` with a ``version``
(write time in microseconds), and the current value of a cell is the row with the largest
version (then the larger count). Appending instead of updating lets many writers and
retried batches share the table without coordination, and readers resolve versions with one
aggregation whose partial (map-side) step keeps the shuffle to one row per cell per task.

The table is partitioned by ``day`` and ``hour`` so hour and range queries read only the
partitions they need.
"""

from __future__ import annotations

import datetime as dt
import time
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtrends.operators.windows import cell_time, day_hour_key, global_rank, utc_time
from tagtrends.sources.tables import HISTORY_SCHEMA

CELL_KEY = ["day", "hour", "minute", "tag"]


def cell_key(cells: DataFrame) -> list[str]:
    """What identifies a cell: in a history of several topics, the topic as well."""
    return [c for c in ("topic_id", *CELL_KEY) if c in cells.columns]


def current_cells(cells: DataFrame) -> DataFrame:
    """Resolve versions: one row per cell, the largest version, then the larger count.

    Tags are compared exactly as stored. Rows with a null count are deletion markers: they
    win like any write and then hide the cell.
    """
    latest = F.max(F.struct("version", F.coalesce("cnt", F.lit(-1)).alias("c"), "cnt")).alias("w")
    resolved = cells.groupBy(*cell_key(cells)).agg(latest)
    return resolved.where(F.col("w.cnt").isNotNull()).select(
        *cell_key(cells), F.col("w.cnt").alias("cnt"), F.col("w.version").alias("version")
    )


def hour_cells(cells: DataFrame, day, hour: int) -> DataFrame:
    """Current cells of one hour; the filter reaches the scan (partition pruning)."""
    one_hour = cells.where((F.col("day") == F.lit(day).cast("date")) & (F.col("hour") == F.lit(hour)))
    return current_cells(one_hour)


def hourly_totals(current: DataFrame) -> DataFrame:
    """Per (day, hour, tag): ``hour_key`` and the sum of the hour's current minute cells."""
    return current.groupBy("day", "hour", "tag").agg(F.sum("cnt").cast("bigint").alias("total")).select(
        "day", "hour", day_hour_key(F.col("day"), F.col("hour")).alias("hour_key"), "tag", "total"
    )


def hour_to_date(cells: DataFrame, as_of) -> DataFrame:
    """Tag totals from the top of ``as_of``'s hour through its minute (08:37 covers 0-37)."""
    ts = utc_time(as_of)
    scoped = cells.where(
        (F.col("day") == F.to_date(ts)) & (F.col("hour") == F.hour(ts)) & (F.col("minute") <= F.minute(ts))
    )
    return current_cells(scoped).groupBy("tag").agg(F.sum("cnt").cast("bigint").alias("total"))


def cloud_weights(totals: DataFrame, base: float = 9.0, scale: float = 0.09) -> DataFrame:
    """Word-cloud size of each tag: ``base + scale * total``, uncapped."""
    size = (F.lit(base) + F.lit(scale) * F.col("total").cast("double")).cast("double")
    return totals.withColumn("size", size)


def daily_trend(current: DataFrame, tag: str | None = None) -> DataFrame:
    """Per (day, tag) totals of current cells, optionally for one exact tag."""
    scoped = current if tag is None else current.where(F.col("tag") == F.lit(tag))
    return scoped.groupBy("day", "tag").agg(F.sum("cnt").cast("bigint").alias("total"))


def range_totals(cells: DataFrame, start, end) -> DataFrame:
    """Tag totals over cells whose time lies in ``[start, end)``, ranked for a trending list.

    The range is also turned into day bounds so the scan skips days outside it.
    """
    lo, hi = utc_time(start), utc_time(end)
    scoped = cells.where((F.col("day") >= F.to_date(lo)) & (F.col("day") <= F.to_date(hi)))
    cur = current_cells(scoped)
    t = cell_time(F.col("day"), F.col("hour"), F.col("minute"))
    totals = cur.where((t >= lo) & (t < hi)).groupBy("tag").agg(F.sum("cnt").cast("bigint").alias("total"))
    return global_rank(totals)


def version_conflicts(cells: DataFrame) -> DataFrame:
    """Cells written more than once with different counts, with their current count."""
    grouped = cells.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("n_writes"),
        F.count_distinct("cnt").alias("n_values"),
        F.max(F.struct("version", "cnt")).getField("cnt").alias("current_cnt"),
    )
    return grouped.where(F.col("n_values") >= 2)


def gap_report(current: DataFrame, step_minutes: int = 2) -> DataFrame:
    """Even-minute window ends with no stored cell between the first and last stored window.

    The grid spans the history's time range (its size grows with elapsed time, not data),
    and missing slots are found with an anti-join against the distinct cell times.
    """
    step = step_minutes * 60
    times = current.select(cell_time(F.col("day"), F.col("hour"), F.col("minute")).alias("t")).distinct()
    secs = F.unix_seconds(F.col("t"))
    bounds = times.agg(F.min(secs).alias("lo"), F.max(secs).alias("hi"))
    first = F.ceil(F.col("lo") / step) * step
    last = F.floor(F.col("hi") / step) * step
    grid = bounds.where(first <= last).select(
        F.explode(F.sequence(first, last, F.lit(step).cast("bigint"))).alias("s")
    ).select(F.timestamp_seconds("s").alias("window_end"))
    return grid.join(times, grid["window_end"] == times["t"], "left_anti")


def hour_to_date_series(current_hour: DataFrame) -> DataFrame:
    """For each tag of one hour, 60 rows of cumulative totals by minute (0 before its first cell)."""
    tags = current_hour.select("tag").distinct()
    minutes = tags.select("tag", F.explode(F.sequence(F.lit(0), F.lit(59))).alias("minute"))
    per_minute = current_hour.groupBy("tag", "minute").agg(F.sum("cnt").alias("c"))
    w = Window.partitionBy("tag").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    joined = minutes.join(per_minute, ["tag", "minute"], "left")
    return joined.select(
        "tag", "minute", F.sum(F.coalesce("c", F.lit(0))).over(w).cast("bigint").alias("cum_total")
    )


def rising_tags(totals: DataFrame) -> DataFrame:
    """Each (hour, tag) total beside the same tag's total of the hour before."""
    hour_start = F.make_timestamp(
        F.year("day"), F.month("day"), F.dayofmonth("day"), F.col("hour"), F.lit(0), F.lit(0)
    )
    cur = totals.select(hour_start.alias("hour_start"), "tag", "total")
    prev = cur.select(
        (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"), "tag", F.col("total").alias("prev")
    )
    joined = cur.join(prev, ["hour_start", "tag"], "left")
    prev_total = F.coalesce("prev", F.lit(0)).cast("bigint")
    return joined.select(
        "hour_start", "tag", "total", prev_total.alias("prev_total"), (F.col("total") - prev_total).alias("delta")
    )


# ---------------------------------------------------------------------------------------
# The history table in the catalog
#
# The history is a catalog table partitioned by day and hour. Partitions are tracked in
# the catalog, so dropping or relocating one is a metadata change that readers see at once.


def create_history(spark: SparkSession, table: str, location: str | None = None, topics: bool = False) -> None:
    """Create the history table if absent; with ``location`` its files live there (external).

    With ``topics``, cells have a ``topic_id`` and every topic has its own history.

    Partitions already on storage at ``location`` (for example written before a restart
    with a fresh catalog) are registered where compactions left them, so readers and writers
    see the whole history, save for days that were purged.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} "
        f"({'topic_id BIGINT, ' if topics else ''}minute INT, tag STRING, cnt BIGINT, version BIGINT, day DATE, hour INT) "
        f"USING parquet PARTITIONED BY (day, hour){where}"
    )
    if location and _exists(spark, location):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        known = set(_partitions(spark, table))
        for part, moved in _moves(spark, table).items():
            if moved:
                action = "SET LOCATION" if part in known else "LOCATION"
                verb = f"PARTITION ({_spec(part)})" if part in known else f"ADD PARTITION ({_spec(part)})"
                spark.sql(f"ALTER TABLE {table} {verb} {action} '{moved}'")
        carry_late_writes(spark, table)
        oldest = _oldest_day(spark, table)
        if oldest:
            _drop_days_before(spark, table, oldest)


def latest_cell_time(cells: DataFrame) -> dt.datetime | None:
    """The UTC time (day + hour + minute) of the latest cell; one value reaches the driver."""
    t = cell_time(F.col("day"), F.col("hour"), F.col("minute"))
    latest = cells.agg(F.max(t).cast("string").alias("t")).collect()[0]["t"]
    return None if latest is None else dt.datetime.fromisoformat(latest)


def latest_day(spark: SparkSession, table: str) -> dt.date:
    """The latest day of the table, from the catalog's partition list; today where it is empty."""
    days = (dt.date.fromisoformat(p.split("/")[0].split("=", 1)[1]) for p in _partitions(spark, table))
    return max(days, default=dt.datetime.now(dt.timezone.utc).date())


def stored_hours(current: DataFrame) -> DataFrame:
    """Per (day, hour) with cells: ``n_cells``, ``n_tags`` (distinct, as stored) and ``total``.

    Counted per tag first, so that no hour's tags have to be gathered.
    """
    per_tag = current.groupBy("day", "hour", "tag").agg(F.count("*").alias("n"), F.sum("cnt").alias("c"))
    return per_tag.groupBy("day", "hour").agg(
        F.sum("n").cast("bigint").alias("n_cells"), F.count("*").alias("n_tags"), F.sum("c").cast("bigint").alias("total")
    )


def hourly_points(totals: DataFrame) -> DataFrame:
    """Per hour: ``day, hour_key, n_points`` and ``points``, a JSON array of
    ``{"dataKey": tag, "dataValue": total}`` ordered by tag in code-point order."""
    point = F.struct(F.col("tag").alias("dataKey"), F.col("total").alias("dataValue"))
    return totals.groupBy("day", "hour", "hour_key").agg(
        F.count(F.lit(1)).alias("n_points"), F.to_json(F.array_sort(F.collect_list(point))).alias("points")
    )


def append_writes(writes: DataFrame, table: str) -> None:
    """Append history rows (day, hour, minute, tag, cnt, version) as they are.

    Rows are gathered by hour first, so an hour gets few files; large hours are split.
    """
    rows = writes.select(*writes.sparkSession.table(table).columns)
    rows.hint("rebalance", "day", "hour").write.insertInto(table)


def replace_windows(spark: SparkSession, table: str, cells: DataFrame, slots: DataFrame, version: int | None = None) -> None:
    """Make ``cells`` the current view of the window slots ``slots`` (day, hour, minute; topic_id).

    Current cells of those slots that ``cells`` does not hold get a deletion marker, and all
    of it is appended under one write version; other slots are untouched.
    """
    history = read_history(spark, table)
    key = cell_key(history)
    current = current_cells(history).join(slots, slots.columns, "left_semi")
    stale = current.join(cells, key, "left_anti").select(*key, F.lit(None).cast("bigint").alias("cnt"))
    upsert_history(cells.select(*key, "cnt").unionByName(stale), table, version)


def write_version() -> int:
    """A write version: the current time in microseconds since the epoch."""
    return time.time_ns() // 1000


def upsert_history(cells: DataFrame, table: str, version: int | None = None) -> None:
    """Append ``cells`` (day, hour, minute, tag, cnt) as writes that replace older ones.

    A null ``cnt`` is a deletion marker for the cell.
    """
    v = write_version() if version is None else version
    schema = cells.sparkSession.table(table).schema
    rows = cells.withColumn("version", F.lit(v))
    rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema)).write.insertInto(table)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """All writes in the history table, in the cell-key column order, without purged days."""
    stored = spark.table(table)
    rows = stored.select(*(c for c in ("topic_id", *HISTORY_SCHEMA.fieldNames()) if c in stored.columns))
    oldest = _oldest_day(spark, table)
    return rows.where(F.col("day") >= F.lit(oldest).cast("date")) if oldest else rows


def scan_hour(spark: SparkSession, table: str, day, hour: int) -> DataFrame:
    """Current cells of one hour, reading only that hour's partition."""
    return hour_cells(read_history(spark, table), day, hour)


def drop_history(spark: SparkSession, table: str) -> bool:
    """Drop the table from the catalog (no error if absent); report whether it still exists.

    Files of a table with an explicit location stay on storage.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    return spark.catalog.tableExists(table)


def purge_before(spark: SparkSession, table: str, cutoff) -> None:
    """Take every day before ``cutoff`` (a date or ISO text) out of the table for good.

    The partitions are dropped, which reads only the catalog's list of them, and the cutoff
    is noted beside the data. Purged days therefore stay away when the table is created
    again over the same files, or when a late writer adds to them. Spark deletes the files of
    a table that it manages; those of a table with an explicit location stay on storage, for
    its owner to delete.
    """
    cutoff = dt.date.fromisoformat(str(cutoff)).isoformat()
    _path(spark, f"{_purge_notes(spark, table)}/{cutoff}", lambda fs, path: fs.mkdirs(path))
    _drop_days_before(spark, table, cutoff)


def _root(spark: SparkSession, table: str) -> str:
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return about.collect()[0]["data_type"].rstrip("/")


def _purge_notes(spark: SparkSession, table: str) -> str:
    """The folder whose entries are the cutoffs of the table's purges; readers skip it."""
    return f"{_root(spark, table)}/_purged_before"


def _oldest_day(spark: SparkSession, table: str) -> str | None:
    """The latest cutoff of the table's purges, the first day that it still holds."""
    notes = _purge_notes(spark, table)
    if not _exists(spark, notes):
        return None
    return max(_names(spark, notes), default=None)


def _drop_days_before(spark: SparkSession, table: str, cutoff: str, batch: int = 500) -> None:
    """Drop the partitions of days before ``cutoff``, ``batch`` of them per statement."""
    old = [p for p in _partitions(spark, table) if p.split("/")[0].split("=", 1)[1] < cutoff]
    for i in range(0, len(old), batch):
        specs = ", ".join(f"PARTITION ({_spec(part)})" for part in old[i : i + batch])
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def _partitions(spark: SparkSession, table: str) -> list[str]:
    return [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]


def _spec(part: str) -> str:
    spec = dict(kv.split("=", 1) for kv in part.split("/"))
    return f"day = DATE'{spec['day']}', hour = {int(spec['hour'])}"


def compact_history(spark: SparkSession, table: str, new_location: str | None = None) -> None:
    """Rewrite the history so it holds only current cells, without changing what readers see.

    The current view is written once to ``new_location`` (by default a folder beside the data
    that readers skip); then each partition of the table is pointed at its new folder in a
    single catalog update, so a reader sees either the old files of a partition or the new
    ones, never a mix. A log beside the data keeps where each partition went and which files
    its new folder stands for. It lets the table be created again over the same files, and
    shows which files a slow writer added to an old folder: those are appended again, now or
    by the next :func:`carry_late_writes`. Old files are left in place.
    """
    run = f"{write_version():020d}"
    new_location = (new_location or f"{_root(spark, table)}/_compacted/{run}").rstrip("/")
    parts = _partitions(spark, table)
    history = read_history(spark, table)
    files = sorted(history.inputFiles())
    current = current_cells(history).select(*spark.table(table).columns).hint("rebalance", "day", "hour")
    current.write.mode("errorifexists").partitionBy("day", "hour").parquet(new_location)
    moves = [(part, path if _exists(spark, path := f"{new_location}/{part}") else None) for part in parts]
    _log_moves(spark, table, run, moves, files)
    for part, path in moves:
        if path:
            spark.sql(f"ALTER TABLE {table} PARTITION ({_spec(part)}) SET LOCATION '{path}'")
    # Partitions without any current cell stay as they are: all they hold is hidden.
    spark.catalog.refreshTable(table)
    carry_late_writes(spark, table)


LOG_SCHEMA = "run string, partition string, location string, file string"


def _log_moves(spark: SparkSession, table: str, run: str, moves: list[tuple[str, str | None]], files: list[str]) -> None:
    rows = [(run, part, path, None) for part, path in moves if path] + [(run, None, None, f) for f in files]
    if rows:
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(f"{_root(spark, table)}/_moved/run={run}")


def _moved(spark: SparkSession, table: str) -> DataFrame | None:
    log = f"{_root(spark, table)}/_moved"
    return spark.read.schema(LOG_SCHEMA).parquet(*(f"{log}/{n}" for n in _names(spark, log))) if _exists(spark, log) else None


def _moves(spark: SparkSession, table: str) -> dict[str, str]:
    """Where the latest compaction put each partition; one entry per hour of history at most."""
    log = _moved(spark, table)
    if log is None:
        return {}
    latest = log.where("partition is not null").groupBy("partition").agg(F.max_by("location", "run").alias("location"))
    return {r.partition: r.location for r in latest.collect()}


def carry_late_writes(spark: SparkSession, table: str) -> None:
    """Append again what slow writers left in folders that a compaction had replaced.

    A write that starts before a partition moves and ends after it lands in the old folder.
    Writes have versions, so appending one twice changes nothing.
    """
    log = _moved(spark, table)
    if log is None:
        return
    known = {r.file for r in log.where("file is not null").select("file").distinct().collect()}
    live = set(spark.table(table).inputFiles())
    late = sorted(_later_files(spark, known) - live)
    if late:
        append_writes(_read_files(spark, late, spark.table(table).drop("day", "hour").schema), table)
        _log_moves(spark, table, f"{write_version():020d}", [], late)


def _later_files(spark: SparkSession, files: set[str]) -> set[str]:
    """Files that now lie beside ``files`` but are not among them."""
    folders = {folder for folder in {f.rsplit("/", 1)[0] for f in files} if _exists(spark, unquote(folder))}
    return set(_read_files(spark, folders).inputFiles()) - files if folders else set()


def _read_files(spark: SparkSession, paths: set[str] | list[str], schema: StructType | str = "version bigint") -> DataFrame:
    """History rows of single files or hour folders; day and hour come from their paths."""
    rows = spark.read.schema(schema).parquet(*(unquote(p) for p in sorted(paths)))
    place = F.col("_metadata.file_path")
    return rows.select(
        "*",
        F.regexp_extract(place, "/day=([^/]+)/hour=", 1).cast("date").alias("day"),
        F.regexp_extract(place, "/hour=([0-9]+)/", 1).cast("int").alias("hour"),
    )


def _path(spark: SparkSession, path: str, action):
    """``action(file system, path)`` on the storage that ``path`` names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return action(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath)


def _exists(spark: SparkSession, path: str) -> bool:
    return _path(spark, path, lambda fs, hpath: fs.exists(hpath))


def _names(spark: SparkSession, folder: str) -> list[str]:
    return [f.getPath().getName() for f in _path(spark, folder, lambda fs, path: fs.listStatus(path))]
