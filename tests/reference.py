"""Plain-Python versions of the message rules, used as brute-force expectations.

They read the Parquet tables with pyarrow and apply each rule row by row, with none of the
Spark code, so agreement with the Spark jobs is an independent check.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq

STANDARD = (
    ("entities",),
    ("retweeted_status", "entities"),
    ("retweeted_status", "quoted_status", "entities"),
    ("quoted_status", "entities"),
)
SEPARATOR = re.compile(r"[^\w]+")


def table(base: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def _reject_constant(name: str):
    raise ValueError(name)


def parse(value):
    """(document, ok): ``ok`` is False for null, blank or not exactly one JSON document."""
    if value is None or value.strip(" \t\r\n") == "":
        return None, False
    try:
        return json.loads(value, parse_constant=_reject_constant), True
    except ValueError:
        return None, False


def kind(value) -> str:
    doc, ok = parse(value)
    if not ok:
        return "invalid"
    if not isinstance(doc, dict):
        return "other"
    if "limit" in doc:
        return "limit"
    if "delete" in doc:
        return "delete"
    if any(k in doc for k in ("text", "entities", "user")):
        return "status"
    return "other"


def raw_tags(value, paths=STANDARD) -> list[str]:
    """Distinct (case-sensitive), non-empty hashtag texts of one payload, in order."""
    doc, ok = parse(value)
    if not ok or not isinstance(doc, dict):
        return []
    out: list[str] = []
    for path in paths:
        node = doc
        for key in path:
            node = node.get(key) if isinstance(node, dict) else None
        items = node.get("hashtags") if isinstance(node, dict) else None
        if not isinstance(items, list):
            continue
        for item in items:
            text = item.get("text") if isinstance(item, dict) else None
            if isinstance(text, str) and text and text not in out:
                out.append(text)
    return out


def lower(text: str) -> str:
    """Unicode default lower-casing with the final-sigma rule, as Spark's ``lower`` does."""
    low = text.lower()
    return re.sub(r"σ(?![\w])", lambda m: "ς" if m.start() > 0 and low[m.start() - 1].isalpha() else "σ", low)


def message_tags(base: str) -> set[tuple]:
    """``(msg_id, ts, raw_tag, tag)`` rows."""
    rows = set()
    for m in table(base, "messages"):
        for raw in raw_tags(m["value"]):
            rows.add((m["msg_id"], m["ts"].replace(tzinfo=None), raw, lower(raw)))
    return rows


def window_end(ts: dt.datetime, size: int = 120, offset: int = 0) -> dt.datetime:
    epoch = int((ts - dt.datetime(1970, 1, 1)).total_seconds() // 1)
    start = (epoch - offset) // size * size + offset
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=start + size)


def terms(text) -> set[str]:
    if not isinstance(text, str):
        return set()
    return {t for t in SEPARATOR.split(text.lower()) if t}


def keyword_pairs(base: str, active_only: bool = False) -> set[tuple]:
    phrases = []
    for t in table(base, "topics"):
        if active_only and not t["active"]:
            continue
        for p in (t["keywords"] or "").split(","):
            ts = terms(p)
            if ts:
                phrases.append((t["topic_id"], ts))
    pairs = set()
    for m in table(base, "messages"):
        doc, ok = parse(m["value"])
        text = doc.get("text") if ok and isinstance(doc, dict) else None
        words = terms(text)
        for topic_id, ts in phrases:
            if ts <= words:
                pairs.add((topic_id, m["msg_id"]))
    return pairs
