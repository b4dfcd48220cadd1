"""Next-hour forecasts for the leading tags, from their whole hourly history.

Hours of the day differ in how busy they are, so each hourly total is first divided by the
usual share of its hour of the day. Of what remains, recent hours weigh most: a weight
halves every ``half_life`` hours. The weighted mean, times the share of the hour to come, is
the forecast. Every tag costs one grouped sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.operators import history as H
from tagtrends.operators import messages as M
from tagtrends.operators import windows as W
from tagtrends.plans import inputs


def hourly_forecast(series: DataFrame, half_life: float = 6.0) -> DataFrame:
    """Forecast the hour after the last one of ``series(tag, h, y)``, ``h`` in whole hours.

    Hours in which a tag has no row count as zero. Returns ``tag, h`` (the hour to come),
    ``forecast, last_total`` and ``season``, how busy that hour of the day is (1: average).
    An hour of the day that the history has never seen counts as average.
    """
    by_hour = series.groupBy((F.col("h") % 24).alias("hour")).agg(F.sum("y").alias("y"), F.min("h").alias("first"), F.max("h").alias("last"))
    by_hour = by_hour.collect()  # at most 24 rows
    first, last = min((r["first"] for r in by_hour), default=0), max((r["last"] for r in by_hour), default=0)
    mean = sum(r.y for r in by_hour) / (last - first + 1)
    season = {r.hour: r.y / ((last - r.hour) // 24 - (first - 1 - r.hour) // 24) / mean for r in by_hour}
    coming = season.get((last + 1) % 24, 1.0)
    decay = 0.5 ** (1 / half_life)
    weights = (1 - decay ** (last - first + 1)) / (1 - decay)
    usual = F.element_at(F.create_map(*(F.lit(v) for pair in (season or {0: 1.0}).items() for v in pair)), (F.col("h") % 24))
    recent = F.sum(F.pow(F.lit(decay), F.lit(last) - F.col("h")) * F.col("y") / usual)
    return series.groupBy("tag").agg(
        F.lit(last + 1).cast("bigint").alias("h"),
        (recent / weights * coming).alias("forecast"),
        F.sum(F.when(F.col("h") == last, F.col("y")).otherwise(0.0)).alias("last_total"),
        F.lit(coming).alias("season"),
    )


def forecast_hourly_tag_counts(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """Forecast the next hour's count of the ``top`` tags by forecast (ties: smaller tag).

    Columns: ``tag, hour_start`` (the forecast hour), ``forecast``, ``last_total`` (the last
    stored hour), ``season`` (how busy the forecast hour usually is; 1 is average), and
    ``archive_last`` (exact count of the last hour from the message archive, null when the
    archive does not cover it).
    """
    totals = H.hourly_totals(H.current_cells(inputs.history_writes(spark, base_dir)))
    hour_no = F.floor(F.unix_seconds(W.cell_time(F.col("day"), F.col("hour"), F.lit(0))) / 3600)
    series = totals.where("total > 0").select("tag", hour_no.alias("h"), F.col("total").cast("double").alias("y"))
    leaders = hourly_forecast(series).orderBy(F.desc("forecast"), "tag").limit(top)
    leaders = leaders.withColumn("hour_start", F.timestamp_seconds(F.col("h") * 3600)).drop("h")
    last = H.latest_cell_time(inputs.history_writes(spark, base_dir))
    hour = F.date_trunc("hour", W.utc_time(last))
    messages = inputs.messages(spark, base_dir).where((F.col("ts") >= hour) & (F.col("ts") < hour + F.expr("INTERVAL 1 HOUR")))
    archive = M.message_tags(messages).groupBy("tag").agg(F.count(F.lit(1)).alias("archive_last"))
    return leaders.join(archive, "tag", "left").select("tag", "hour_start", "forecast", "last_total", "season", "archive_last")


def writer_totals(rollups: DataFrame) -> DataFrame:
    """``tag, h, y``: each hour's count, the writers' latest counts added up; h in whole hours."""
    latest = rollups.groupBy("writer_id", "hour_start", "tag").agg(F.max(F.struct("written_at", "total")).alias("w"))
    hour = F.floor(F.unix_seconds("hour_start") / 3600).alias("h")
    return latest.groupBy("tag", hour).agg(F.sum("w.total").cast("bigint").alias("y"))


def weekly_forecast(series: DataFrame, first: int, start: int, end: int, weeks: int = 8, decay: float = 0.9) -> DataFrame:
    """Forecast the hours ``start`` to ``end`` (excluded) of every tag of ``series(tag, h, y)``.

    An hour is expected to be like the same hour of up to ``weeks`` earlier weeks since the
    hour ``first``; a week further back weighs ``decay`` times as much. Nothing from the
    forecast day itself or later is used, and hours without a row count as zero: each count is
    sent to the hours that it helps to forecast, so no empty hour is stored or joined. Returns
    ``tag, h, forecast`` where it is above zero.
    """
    week = 7 * 24
    ahead = F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("k")
    sent = series.where(F.col("h") < end).select("tag", "h", "y", ahead).withColumn("h", F.col("h") + week * F.col("k"))
    sent = sent.where((F.col("h") >= start) & (F.col("h") < end))
    # The same weeks are there for all tags, so the weights follow from the hour alone.
    known = F.least(F.lit(weeks), F.floor((F.col("h") - first) / week))
    total = (1 - F.pow(F.lit(decay), known)) / (1 - decay)
    return sent.groupBy("tag", "h").agg(F.sum(F.pow(F.lit(decay), F.col("k") - 1) * F.col("y")).alias("s")).select("tag", "h", (F.col("s") / total).alias("forecast"))


def backtest_tag_forecasts(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Forecasts of every tag's hourly counts through the last ``days`` days, beside what came.

    Each day is forecast from earlier days alone, for all tags seen before the first of them.
    """
    series = writer_totals(inputs.hourly_rollups(spark, base_dir))
    first, last = series.agg(F.min("h"), F.max("h")).first()
    if last is None:
        first = last = 0
    end = (last // 24 + 1) * 24
    start = end - 24 * days
    hours = F.explode(F.sequence(F.lit(start).cast("bigint"), F.lit(end - 1).cast("bigint"))).alias("h")
    tags = series.where((F.col("h") < start) & (F.col("y") > 0)).select("tag").distinct()
    actual = series.where(F.col("h") >= start)
    out = tags.select("tag", hours).join(actual, ["tag", "h"], "left").join(weekly_forecast(series, first, start, end), ["tag", "h"], "left")
    return out.select(
        "tag",
        F.timestamp_seconds(F.col("h") * 3600).alias("hour_start"),
        F.coalesce("y", F.lit(0)).cast("bigint").alias("actual"),
        F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
    )
