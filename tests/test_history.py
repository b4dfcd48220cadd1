"""History jobs against their reference SQL, plus table upkeep behaviour."""

from __future__ import annotations

import datetime as dt
import time
import uuid

import pytest
from pyspark.sql import functions as F

from tagtrends.operators import history as H
from tagtrends.operators.windows import global_rank
from tagtrends.plans import history as jobs
from tagtrends.plans import history_sql as sql
from tagtrends.plans.forecast import hourly_forecast
from tests.conftest import data_dir, duck, rows_of, same_rows

CASES = [
    (jobs.current_history_cells, sql.CURRENT_CELLS),
    (jobs.hourly_totals_from_history, sql.HOURLY_TOTALS),
    (jobs.history_version_conflicts, sql.VERSION_CONFLICTS),
    (jobs.daily_tag_trend, sql.DAILY_TREND),
    (jobs.rising_tags_hour_over_hour, sql.RISING_TAGS),
    (jobs.history_gap_report, sql.GAP_REPORT),
    (jobs.history_hour_scan, sql.HOUR_SCAN),
    (jobs.hour_to_date_series, sql.HOUR_TO_DATE_SERIES),
    (jobs.dashboard_word_cloud, sql.WORD_CLOUD),
    (jobs.history_range_totals, sql.RANGE_TOTALS),
    (jobs.purge_history_before, sql.PURGE_BEFORE),
    (jobs.compact_history, sql.CURRENT_CELLS),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, reference):
    base = data_dir(folder)
    same_rows(rows_of(job(spark, base)), duck(base, reference))


def _cells(spark, rows):
    schema = "day date, hour int, minute int, tag string, cnt bigint, version bigint"
    return spark.createDataFrame(rows, schema)


def test_current_cells_picks_latest_then_larger(spark):
    d = dt.date(2026, 3, 2)
    writes = _cells(
        spark,
        [
            (d, 9, 0, "a", 5, 1),
            (d, 9, 0, "a", 7, 2),
            (d, 9, 0, "a", 6, 2),
            (d, 9, 0, "A", 1, 1),
            (d, 9, 0, "a ", 2, 1),
            (d, 9, 2, "a", 3, 1),
            (d, 9, 2, "a", 3, 1),
        ],
    )
    got = {(r.minute, r.tag): r.cnt for r in H.current_cells(writes).collect()}
    assert got == {(0, "a"): 7, (0, "A"): 1, (0, "a "): 2, (2, "a"): 3}


def test_hour_one_never_matches_teens(spark):
    d = dt.date(2026, 3, 2)
    writes = _cells(spark, [(d, 1, 0, "x", 1, 1), (d, 10, 0, "y", 1, 1), (d, 11, 0, "z", 1, 1)])
    assert [r.tag for r in H.hour_cells(writes, d, 1).collect()] == ["x"]


def test_hour_to_date_covers_minutes_up_to_as_of(spark):
    d = dt.date(2026, 3, 2)
    writes = _cells(spark, [(d, 8, 36, "t", 1, 1), (d, 8, 37, "t", 2, 1), (d, 8, 38, "t", 4, 1), (d, 7, 37, "t", 8, 1)])
    totals = H.hour_to_date(writes, "2026-03-02 08:37:59")
    assert [tuple(r) for r in totals.collect()] == [("t", 3)]
    sized = H.cloud_weights(totals).collect()[0]
    assert sized["size"] == pytest.approx(9 + 0.09 * 3)


def test_hour_scan_reads_only_its_partition(spark):
    table = jobs.open_history(spark, data_dir("sf0.001"))
    latest = H.latest_cell_time(H.read_history(spark, table))
    day, hour = latest.date(), latest.hour
    plan = H.hour_cells(H.read_history(spark, table), day, hour)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "hour#" in plan
    files = H.hour_cells(H.read_history(spark, table), day, hour).inputFiles()
    assert files and all(f"day={day}" in f and f"hour={hour}/" in f for f in files)


def test_drop_history_table_removes_catalog_entry_and_keeps_files(spark, scratch):
    base = data_dir("sf0.001")
    table = jobs.open_history(spark, base)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()[0][1]
    out = jobs.drop_history_table(spark, base, table=table).collect()
    assert out[0]["table_exists"] is False
    assert jobs.drop_history_table(spark, base, table=table).collect()[0]["table_exists"] is False
    assert spark.read.parquet(location).count() > 0


def test_compact_keeps_current_view(spark):
    base = data_dir("odd")
    table = jobs.open_history(spark, base)
    before = rows_of(H.current_cells(H.read_history(spark, table)))
    H.compact_history(spark, table, f"{spark.conf.get('spark.checkpoint.dir')}/compact-{table}")
    after_rows = H.read_history(spark, table)
    same_rows(rows_of(H.current_cells(after_rows)), before)
    assert after_rows.count() == len(before)


def test_backfill_is_idempotent_and_matches_recomputed_cells(spark):
    base = data_dir("sf0.001")
    from tagtrends.plans.windows import top_window_cells

    table = jobs.open_history(spark, base)
    first = rows_of(jobs.backfill_hashtag_history(spark, base, table=table))
    second = rows_of(jobs.backfill_hashtag_history(spark, base, table=table))
    same_rows(first, second)
    same_rows(first, rows_of(top_window_cells(spark, base)))


def test_backfill_leaves_other_windows_untouched(spark):
    base = data_dir("sf0.001")
    table = jobs.open_history(spark, base)
    before = H.current_cells(H.read_history(spark, table))
    odd_minutes = rows_of(before.where(F.col("minute") % 2 == 1))
    jobs.backfill_hashtag_history(spark, base, table=table)
    after = H.current_cells(H.read_history(spark, table))
    same_rows(rows_of(after.where(F.col("minute") % 2 == 1)), odd_minutes)


def test_backfill_of_a_range_writes_only_windows_that_end_in_it(spark):
    base = data_dir("sf0.001")
    from tagtrends.plans.windows import top_window_cells

    cells = top_window_cells(spark, base)
    end_of = H.cell_time(F.col("day"), F.col("hour"), F.col("minute"))
    ends = sorted(dt.datetime.fromisoformat(r[0]) for r in cells.select(end_of.cast("string")).distinct().collect())
    start, end = ends[len(ends) // 4], ends[len(ends) // 2]
    for shift in (dt.timedelta(0), dt.timedelta(seconds=1)):
        got = jobs.backfill_hashtag_history(spark, base, start=start + shift, end=end + shift)
        lo, hi = str(start + shift), str(end + shift)
        same_rows(rows_of(got), rows_of(cells.where((end_of >= lo) & (end_of < hi))))


def _new_table(spark, scratch, rows):
    name = f"t_{uuid.uuid4().hex[:12]}"
    H.create_history(spark, name, f"{scratch}/{name}")
    H.append_writes(_cells(spark, rows), name)
    return name


OLD, NEW = dt.date(2026, 3, 1), dt.date(2026, 3, 2)


def test_purged_days_stay_away(spark, scratch):
    table = _new_table(spark, scratch, [(OLD, 9, 0, "a", 1, 1), (NEW, 9, 0, "b", 2, 1)])
    left = jobs.purge_history_before(spark, "", cutoff=NEW, table=table)
    assert rows_of(left) == [(NEW, 1)]
    H.drop_history(spark, table)
    H.create_history(spark, table, f"{scratch}/{table}")
    assert [r.tag for r in H.read_history(spark, table).collect()] == ["b"]
    assert [r.tag for r in spark.table(table).collect()] == ["b"]
    H.append_writes(_cells(spark, [(OLD, 9, 0, "late", 1, 2)]), table)
    assert [r.tag for r in H.read_history(spark, table).collect()] == ["b"]


def test_writes_during_compaction_survive(spark, scratch, monkeypatch):
    table = _new_table(spark, scratch, [(NEW, 9, 0, "a", 5, 1), (NEW, 9, 0, "a", 6, 2), (NEW, 9, 2, "b", 1, 1)])
    resolve = H.current_cells

    def write_meanwhile(cells):
        late = [(NEW, 9, 0, "a", 9, 3), (NEW, 10, 0, "c", 4, 3)]
        resolved = spark.createDataFrame(resolve(cells).collect(), "day date, hour int, minute int, tag string, cnt bigint, version bigint")
        H.append_writes(_cells(spark, late), table)
        return resolved

    monkeypatch.setattr(H, "current_cells", write_meanwhile)
    H.compact_history(spark, table, f"{scratch}/{table}-compacted")
    monkeypatch.undo()
    got = {(r.hour, r.minute, r.tag): r.cnt for r in H.current_cells(H.read_history(spark, table)).collect()}
    assert got == {(9, 0, "a"): 9, (9, 2, "b"): 1, (10, 0, "c"): 4}


def test_jobs_read_the_named_table(spark, scratch):
    table = _new_table(spark, scratch, [(NEW, 9, 0, "a", 5, 1), (NEW, 9, 4, "a", 1, 1), (NEW, 8, 0, "b", 1, 1)])
    assert sorted(rows_of(jobs.history_hour_scan(spark, "", table=table))) == [(0, "a", 5), (4, "a", 1)]
    cloud = jobs.dashboard_word_cloud(spark, "", as_of=dt.datetime(2026, 3, 2, 9, 3), table=table)
    assert [(r.tag, r.total) for r in cloud.collect()] == [("a", 5)]


def test_times_without_a_zone_are_utc_wherever_the_host_is(spark, monkeypatch):
    base = data_dir("sf0.001")
    times = {"start": dt.datetime(2026, 3, 3, 1), "end": dt.datetime(2026, 3, 3, 5)}
    expected = rows_of(jobs.history_range_totals(spark, base, **{k: str(v) for k, v in times.items()}))
    series = rows_of(jobs.hour_to_date_series(spark, base))
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        same_rows(rows_of(jobs.history_range_totals(spark, base, **times)), expected)
        same_rows(rows_of(jobs.hour_to_date_series(spark, base)), series)
        assert series
    finally:
        monkeypatch.undo()
        time.tzset()


def test_rank_orders_many_equal_totals(spark):
    rows = [(f"t{i:04}", 1 if i % 50 else i) for i in range(2000)]
    got = {r.tag: r.rank for r in global_rank(spark.createDataFrame(rows, "tag string, total bigint").repartition(7)).collect()}
    assert got == {tag: n for n, (tag, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1)}


def test_forecast_follows_the_hours_of_the_day(spark):
    usual = [10 + 5 * (h % 24 in (18, 19, 20)) for h in range(24 * 10 + 18)]
    rows = [(tag, h, float(share * y)) for h, y in enumerate(usual) for tag, share in (("a", 3), ("b", 1))]
    got = {r.tag: r for r in hourly_forecast(spark.createDataFrame(rows, "tag string, h bigint, y double")).collect()}
    assert {r.h for r in got.values()} == {24 * 10 + 18}
    assert got["a"].forecast == pytest.approx(45, rel=0.02) and got["b"].forecast == pytest.approx(15, rel=0.02)
    assert got["a"].last_total == 30
    assert hourly_forecast(spark.createDataFrame([], "tag string, h bigint, y double")).count() == 0


def _view(spark, table):
    return sorted(rows_of(H.current_cells(H.read_history(spark, table))))


def test_a_compacted_table_is_created_again_as_it_was(spark, scratch):
    table = _new_table(spark, scratch, [(NEW, 9, 0, "a", 5, 1), (NEW, 9, 0, "a", 6, 2), (NEW, 10, 0, "gone", 1, 1), (NEW, 10, 0, "gone", None, 2)])
    H.compact_history(spark, table)
    H.append_writes(_cells(spark, [(NEW, 9, 0, "a", 9, 3), (NEW, 9, 2, "new", 1, 3), (NEW, 11, 0, "c", 1, 3)]), table)
    H.compact_history(spark, table)
    H.append_writes(_cells(spark, [(NEW, 9, 4, "late", 7, 4)]), table)
    before = _view(spark, table)
    assert {(r[3], r[4]) for r in before} == {("a", 9), ("new", 1), ("c", 1), ("late", 7)}
    for _ in range(2):
        H.drop_history(spark, table)
        H.create_history(spark, table, f"{scratch}/{table}")
        assert _view(spark, table) == before
    H.compact_history(spark, table)
    assert _view(spark, table) == before


def test_a_write_that_ends_after_compaction_is_carried_over(spark, scratch):
    table = _new_table(spark, scratch, [(NEW, 9, 0, "a", 5, 1)])
    H.compact_history(spark, table)
    slow = _cells(spark, [(NEW, 9, 0, "a", 8, 2)]).drop("day", "hour")
    slow.write.mode("append").parquet(f"{scratch}/{table}/day={NEW}/hour=9")
    H.carry_late_writes(spark, table)
    H.carry_late_writes(spark, table)
    assert [r[4] for r in _view(spark, table)] == [8]
    assert H.read_history(spark, table).count() == 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upkeep_keeps_the_last_days(spark, folder):
    base, table = data_dir(folder), f"t_{uuid.uuid4().hex[:12]}"
    H.create_history(spark, table)
    H.append_writes(jobs.inputs.history_writes(spark, base), table)
    days = sorted({r[0] for r in _view(spark, table)})
    kept = [r for r in _view(spark, table) if r[0] >= days[-1] - dt.timedelta(days=1)]
    expected = []
    for day, hour in {r[:2] for r in kept}:
        own = [r for r in kept if r[:2] == (day, hour)]
        expected.append((day, hour, len(own), len({r[3] for r in own}), sum(r[4] for r in own)))
    location = H._root(spark, table)
    for _ in range(2):
        same_rows(rows_of(jobs.maintain_history_table(spark, base, table=table, keep_days=2)), expected)
        assert _view(spark, table) == kept
        assert H.read_history(spark, table).count() == len(kept)
    left = {n.split("=")[1] for n in H._names(spark, location) if n.startswith("day=")}
    hours = {n: H._names(spark, f"{location}/day={n}") for n in left}
    assert all(not h for n, h in hours.items() if n < str(days[-1] - dt.timedelta(days=1)))
