"""Migration between the old wide store layout and long history cells.

The old store kept one row per ``yyyy/MM/dd:H:tag`` key with a cell per minute (qualifier
= minute text, value = 4-byte big-endian count) and several versions per cell. Import
validates every key and cell, resolves versions, and sets rejects aside with a reason;
export writes current cells back in that layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrends.operators.windows import day_hour_key

_KEY = r"(?s)^([^:]*):([^:]*):(.*)$"


def _key_parts(row_key: Column) -> tuple[Column, Column, Column, Column]:
    """(date, hour, tag, key_ok) of a row key split at its first two ':'."""
    date_txt = F.regexp_extract(row_key, _KEY, 1)
    hour_txt = F.regexp_extract(row_key, _KEY, 2)
    tag = F.regexp_extract(row_key, _KEY, 3)
    day = F.try_to_date(date_txt, "yyyy/MM/dd")
    date_ok = date_txt.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z") & day.isNotNull() & (
        F.date_format(day, "yyyy/MM/dd") == date_txt
    )
    hour_ok = hour_txt.rlike(r"^[0-9]{1,2}\z") & (hour_txt.try_cast("int") <= 23)
    ok = row_key.rlike(_KEY) & date_ok & hour_ok & (F.length(tag) > 0)
    return day, hour_txt.try_cast("int"), tag, F.coalesce(ok, F.lit(False))


def _signed_int32(value: Column) -> Column:
    """A 4-byte big-endian two's-complement value as a number."""
    unsigned = F.conv(F.hex(value), 16, 10).cast("bigint")
    return F.when(unsigned >= F.lit(1 << 31), unsigned - F.lit(1 << 32)).otherwise(unsigned)


def _cell_reason(cell: Column) -> Column:
    q = cell["qualifier"]
    q_ok = q.rlike(r"^(0|[1-9][0-9]?)\z") & (q.try_cast("int") <= 59)
    return (
        F.when(cell.isNull() | ~F.coalesce(q_ok, F.lit(False)), F.lit("bad_qualifier"))
        .when(F.coalesce(F.length(cell["value"]) != 4, F.lit(True)), F.lit("bad_value"))
        .when(cell["written"].isNull(), F.lit("no_written"))
    )


def legacy_quarantine(rows: DataFrame) -> DataFrame:
    """Keys and cells that cannot be migrated: ``row_key, qualifier, reason``.

    A bad key gives one row (its cells unchecked); a good key with no cells gives
    'no_cells'; each invalid cell of a good key gives its first failing reason.
    """
    *_, key_ok = _key_parts(F.col("row_key"))

    def reject(qualifier: Column, reason: Column) -> Column:
        return F.struct(qualifier.cast("string").alias("qualifier"), reason.alias("reason"))

    checked = F.transform("cells", lambda c: reject(c["qualifier"], _cell_reason(c)))
    rejects = (
        F.when(~key_ok, F.array(reject(F.lit(None), F.lit("bad_key"))))
        .when(F.coalesce(F.size("cells"), F.lit(0)) <= 0, F.array(reject(F.lit(None), F.lit("no_cells"))))
        .otherwise(F.filter(checked, lambda r: r["reason"].isNotNull()))
    )
    return rows.select("row_key", F.explode(rejects).alias("r")).select("row_key", "r.qualifier", "r.reason")


def import_legacy_rows(rows: DataFrame) -> DataFrame:
    """Valid cells of the old store as history cells, one per (day, hour, minute, tag).

    Among all versions of a cell across rows, the latest ``written`` wins, then the larger
    value; ``version`` is ``written`` in microseconds.
    """
    day, hour, tag, ok = _key_parts(F.col("row_key"))
    keyed = rows.where(ok).select(day.alias("day"), hour.alias("hour"), tag.alias("tag"), "cells")
    cells = keyed.select("day", "hour", "tag", F.explode("cells").alias("c")).where(_cell_reason(F.col("c")).isNull())
    versions = cells.select(
        "day",
        "hour",
        F.col("c.qualifier").cast("int").alias("minute"),
        "tag",
        F.struct(F.col("c.written").alias("written"), _signed_int32(F.col("c.value")).alias("cnt")).alias("v"),
    )
    latest = versions.groupBy("day", "hour", "minute", "tag").agg(F.max("v").alias("v"))
    return latest.select(
        "day", "hour", "minute", "tag", F.col("v.cnt").alias("cnt"), F.unix_micros(F.col("v.written")).alias("version")
    )


def to_wide_rows(current: DataFrame) -> DataFrame:
    """Current cells in the wide layout: ``row_key`` and a map of minute text to count."""
    key = F.concat(day_hour_key(F.col("day"), F.col("hour")), F.lit(":"), F.col("tag"))
    return current.groupBy("day", "hour", "tag").agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct(F.col("minute").cast("string"), F.col("cnt").cast("bigint"))))
        ).alias("htt")
    ).select(key.alias("row_key"), "htt")


def from_wide_rows(wide: DataFrame) -> DataFrame:
    """Wide rows (``row_key``, ``htt`` map of minute text to count) back to long cells."""
    day, hour, tag, ok = _key_parts(F.col("row_key"))
    keyed = wide.where(ok).select(day.alias("day"), hour.alias("hour"), tag.alias("tag"), "htt")
    return keyed.select("day", "hour", F.explode("htt").alias("m", "cnt"), "tag").select(
        "day", "hour", F.col("m").cast("int").alias("minute"), "tag", "cnt"
    )
