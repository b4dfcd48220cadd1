"""Migration of the old wide store: validation, version resolution and the round trip."""

from __future__ import annotations

import datetime as dt
import re
import struct

import pytest

from tagtrends.operators import history as H
from tagtrends.operators import legacy as L
from tagtrends.plans import history as jobs
from tests import reference as ref
from tests.conftest import data_dir, rows_of, same_rows


def _key(row_key):
    m = re.fullmatch(r"([^:]*):([^:]*):(.*)", row_key or "", flags=re.S)
    if not m:
        return None
    date_txt, hour_txt, tag = m.groups()
    try:
        day = dt.datetime.strptime(date_txt, "%Y/%m/%d").date()
    except ValueError:
        return None
    if not re.fullmatch(r"\d{4}/\d{2}/\d{2}", date_txt) or not re.fullmatch(r"[0-9]{1,2}", hour_txt):
        return None
    if int(hour_txt) > 23 or not tag:
        return None
    return day, int(hour_txt), tag


def _reason(cell):
    if cell is None or not re.fullmatch(r"0|[1-9][0-9]?", cell["qualifier"] or "") or int(cell["qualifier"]) > 59:
        return "bad_qualifier"
    if cell["value"] is None or len(cell["value"]) != 4:
        return "bad_value"
    if cell["written"] is None:
        return "no_written"
    return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_import_and_quarantine_match_brute_force(spark, folder):
    base = data_dir(folder)
    best, rejects = {}, []
    for row in ref.table(base, "legacy_rows"):
        key = _key(row["row_key"])
        if key is None:
            rejects.append((row["row_key"], None, "bad_key"))
            continue
        if not row["cells"]:
            rejects.append((row["row_key"], None, "no_cells"))
            continue
        for cell in row["cells"]:
            reason = _reason(cell)
            if reason:
                rejects.append((row["row_key"], None if cell is None else cell["qualifier"], reason))
                continue
            day, hour, tag = key
            value = struct.unpack(">i", cell["value"])[0]
            written = cell["written"]
            k = (day, hour, int(cell["qualifier"]), tag)
            if k not in best or (written, value) > best[k]:
                best[k] = (written, value)
    expected = [
        (*k, v, int((w - dt.datetime(1970, 1, 1, tzinfo=w.tzinfo)).total_seconds()) * 1_000_000 + w.microsecond)
        for k, (w, v) in best.items()
    ]
    same_rows(rows_of(jobs.import_legacy_rows(spark, base)), expected)
    same_rows(rows_of(jobs.legacy_rows_quarantine(spark, base)), rejects)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_wide_export_round_trip(spark, folder):
    base = data_dir(folder)
    from pyspark.sql import functions as F

    current = H.current_cells(jobs.inputs.history_writes(spark, base))
    wide = L.to_wide_rows(current)
    back = L.from_wide_rows(wide)
    same_rows(rows_of(back), rows_of(current.where(F.length("tag") > 0).select("day", "hour", "minute", "tag", "cnt")))
