"""Time windows, ranking and the labels history cells carry.

Windows are epoch-aligned ``[start, end)`` intervals computed by Spark's ``window``
expression, so a tag row falls into its window arithmetically (no join, no Expand for
tumbling windows). Ranking uses ``row_number`` with a limit, which Spark plans as a
``WindowGroupLimit`` that trims each partition before the full sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrends.session import cut_lineage

WINDOW = "120 seconds"


def window_counts(
    rows: DataFrame,
    size: str = WINDOW,
    slide: str | None = None,
    offset: str | None = None,
    ts_col: str = "ts",
) -> DataFrame:
    """Count tag rows per (window, tag): ``window_start, window_end, tag, cnt``.

    ``slide`` defaults to ``size`` (tumbling windows); ``offset`` shifts the window phase.
    """
    w = F.window(ts_col, size, slide or size, offset) if offset else F.window(ts_col, size, slide or size)
    return (
        rows.groupBy(w.alias("w"), "tag")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "tag",
            "cnt",
        )
    )


def rank_column(partition: list[str] | str, order: list[Column] | None = None) -> Column:
    """``row_number`` within ``partition`` by count descending, then tag in code-point order."""
    order = order or [F.col("cnt").desc(), F.col("tag").asc()]
    return F.row_number().over(Window.partitionBy(partition).orderBy(*order))


def top_k(counts: DataFrame, k: int | None = 10, partition: list[str] | str = "window_end") -> DataFrame:
    """Rank tags inside each partition and keep ranks 1..k (all when ``k`` is None)."""
    ranked = counts.withColumn("rank", rank_column(partition))
    return ranked if k is None else ranked.where(F.col("rank") <= k)


def window_cardinality(counts: DataFrame) -> DataFrame:
    """Distinct tags per window, before any top-k cut."""
    return counts.groupBy("window_end").agg(F.count(F.lit(1)).alias("n_tags"))


def window_report(counts: DataFrame, k: int = 10) -> DataFrame:
    """Per window: distinct-tag total and a ``tag (cnt), ...`` line of its top ``k``.

    Both come from one pass: the window's distinct-tag count is a window aggregate over the
    same partition the ranking already uses, so there is no second shuffle or join.
    """
    by_window = Window.partitionBy("window_end")
    ranked = counts.withColumn("n_tags", F.count(F.lit(1)).over(by_window)).withColumn(
        "rank", rank_column("window_end")
    )
    kept = ranked.where(F.col("rank") <= k)
    entry = F.struct("rank", F.format_string("%s (%d)", F.col("tag"), F.col("cnt")).alias("item"))
    return kept.groupBy("window_end").agg(
        F.max("n_tags").cast("bigint").alias("n_tags"),
        F.array_join(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["item"]), ", ").alias("report"),
    )


def hour_key(ts: Column) -> Column:
    """The hour label ``yyyy/MM/dd:H`` (unpadded hour) of a timestamp, in the session zone."""
    return F.date_format(ts, "yyyy/MM/dd:H")


def day_hour_key(day: Column, hour: Column) -> Column:
    """The hour label ``yyyy/MM/dd:H`` from a date and an hour number."""
    return F.concat(F.date_format(day, "yyyy/MM/dd"), F.lit(":"), hour.cast("string"))


def cell_labels(ts: Column) -> list[Column]:
    """``day, hour, minute`` of a window end: the key of a history cell."""
    return [
        F.to_date(ts).alias("day"),
        F.hour(ts).alias("hour"),
        F.minute(ts).alias("minute"),
    ]


def cell_time(day: Column, hour: Column, minute: Column) -> Column:
    """The timestamp of a history cell: ``day + hour + minute`` in the session zone."""
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, F.lit(0))


def utc_time(value) -> Column:
    """A timestamp literal from text or a datetime; without a zone it is read as UTC.

    A datetime is passed on as text, since Spark would read it in the host's zone.
    """
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp")


def top_window_cells(counts: DataFrame, k: int = 10) -> DataFrame:
    """Each window's top ``k`` tags as history cells ``day, hour, minute, tag, cnt``."""
    kept = top_k(counts, k)
    return kept.select(*cell_labels(F.col("window_end")), "tag", "cnt")


def global_rank(totals: DataFrame, value: str = "total", key: str = "tag") -> DataFrame:
    """Rank all rows by ``value`` descending, then ``key``, without one global sort task.

    Rows are split into ranges of (value, key), so many rows of one value spread over
    several tasks. Each range is ranked by itself and starts after the rows of the ranges
    before it; only one row count per range is broadcast. The split is materialised first,
    so that counts and ranks see the same ranges.
    """
    order = [F.col(value).desc(), F.col(key).asc()]
    ranges = cut_lineage(totals.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    starts = starts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    ranked = ranges.withColumn("_r", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    ranked = ranked.join(F.broadcast(starts), "_range")
    return ranked.withColumn("rank", (F.col("_start") + F.col("_r")).cast("int")).drop("_range", "_start", "_r")


def hour_totals(counts: DataFrame) -> DataFrame:
    """Sum window counts into the hour label of each window end: ``hour_key, tag, total``."""
    return counts.groupBy(hour_key(F.col("window_end")).alias("hour_key"), "tag").agg(
        F.sum("cnt").cast("bigint").alias("total")
    )


def leading_tag(counts: DataFrame) -> str | None:
    """The tag with the largest total count (ties: the smaller tag); one row reaches the driver."""
    totals = counts.groupBy("tag").agg(F.sum("cnt").alias("total"))
    best = totals.agg(F.min(F.struct((-F.col("total")).alias("neg"), "tag")).alias("b")).collect()[0]["b"]
    return None if best is None else best["tag"]


def rank_timeline(counts: DataFrame, tag: str) -> DataFrame:
    """Rank and count of ``tag`` in every window where it occurs, with the window's tag count.

    A tag's rank is 1 plus the number of tags of its window ahead of it, so only the windows
    holding the tag are joined back to their counts: no full ranking of every window.
    """
    mine = counts.where(F.col("tag") == F.lit(tag)).select(
        "window_end", F.col("cnt").alias("_cnt"), F.col("tag").alias("_tag")
    )
    joined = counts.join(mine, "window_end")
    ahead = (F.col("cnt") > F.col("_cnt")) | ((F.col("cnt") == F.col("_cnt")) & (F.col("tag") < F.col("_tag")))
    return joined.groupBy("window_end").agg(
        (F.count(F.when(ahead, 1)) + 1).cast("int").alias("rank"),
        F.max("_cnt").alias("cnt"),
        F.count(F.lit(1)).alias("n_tags"),
    )
