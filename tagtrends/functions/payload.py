"""Column expressions over raw JSON payloads.

A payload is parsed once into a VARIANT (binary JSON) value; every later field access is a
cheap binary lookup that stays inside whole-stage code generation. No Python runs per row.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Paths of the entity blocks whose hashtags a status carries: its own, the retweeted
# status, the quote inside a retweet, and a quoted status.
OWN_HASHTAGS = "$.entities.hashtags"
EMBEDDED_HASHTAGS = (
    "$.retweeted_status.entities.hashtags",
    "$.retweeted_status.quoted_status.entities.hashtags",
    "$.quoted_status.entities.hashtags",
)
STANDARD_HASHTAGS = (OWN_HASHTAGS, *EMBEDDED_HASHTAGS)

# Characters that separate keyword terms: anything but Unicode letters, numbers and '_'.
TERM_SEPARATOR = r"[^\p{L}\p{N}_]+"

# Status payloads carry their creation time as e.g. 'Mon Mar 02 08:56:00 +0000 2026': an
# English weekday, then month, day, time, a fixed UTC offset and the year. Spark parses
# weekday names only for output, so the weekday is checked by pattern and the rest parsed.
CREATED_AT_WEEKDAY = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
CREATED_AT_FORMAT = "MMM dd HH:mm:ss '+0000' yyyy"

_JSON_OBJECT_START = r"^[ \t\r\n]*\{"


def parse_document(value: Column | str) -> Column:
    """The payload as a VARIANT when it is exactly one JSON document, else null.

    The text is parsed as the first element of an array whose second is the text's hash.
    Finding the hash in its place proves that the text is one document: anything behind
    the first one (``{"a":1} x``, ``{"a":1}]``) would move or hide it.
    Null, empty and blank payloads give null.
    """
    v = F.col(value) if isinstance(value, str) else value
    seal = F.xxhash64(v)
    wrapped = F.try_parse_json(F.concat(F.lit("["), v, F.lit(","), seal.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(wrapped, "$[1]", "bigint") == seal, F.try_variant_get(wrapped, "$[0]", "variant"))


def is_object_text(value: Column | str) -> Column:
    """True when the payload text starts (after JSON white space) with '{'."""
    v = F.col(value) if isinstance(value, str) else value
    return v.rlike(_JSON_OBJECT_START)


def has_key(doc: Column, key: str) -> Column:
    """True when the JSON object ``doc`` has top-level ``key`` (even with a null value)."""
    return F.try_variant_get(doc, f"$.{key}", "variant").isNotNull()


def payload_kind(value: Column | str, doc: Column) -> Column:
    """Classify a payload: 'invalid', 'other', 'limit', 'delete' or 'status'."""
    obj = doc.isNotNull() & is_object_text(value)
    return (
        F.when(doc.isNull(), F.lit("invalid"))
        .when(~obj, F.lit("other"))
        .when(has_key(doc, "limit"), F.lit("limit"))
        .when(has_key(doc, "delete"), F.lit("delete"))
        .when(has_key(doc, "text") | has_key(doc, "entities") | has_key(doc, "user"), F.lit("status"))
        .otherwise(F.lit("other"))
    )


def invalid_reason(value: Column | str, doc: Column) -> Column:
    """Why a payload is unreadable: 'null', 'empty', 'malformed', 'not_object'; null if readable."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(v.rlike(r"^\s*$"), F.lit("empty"))
        .when(doc.isNull(), F.lit("malformed"))
        .when(~is_object_text(v), F.lit("not_object"))
    )


def string_field(doc: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null (numbers are not coerced)."""
    node = F.try_variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(node) == F.lit("STRING"), F.try_variant_get(node, "$", "string"))


def integer_field(doc: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer of at most 64 bits, else null."""
    node = F.try_variant_get(doc, path, "variant")
    whole = F.schema_of_variant(node).isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    return F.when(whole, F.try_variant_get(node, "$", "bigint"))


def hashtag_texts(doc: Column, paths: tuple[str, ...] | list[str]) -> Column:
    """Raw hashtag texts found under ``paths``, in payload order, with repeats.

    Each path names a JSON array of hashtag entities; elements whose ``text`` is missing,
    null or not a string are skipped.
    """
    arrays = [F.try_variant_get(doc, p, "array<variant>") for p in paths]
    elements = F.flatten(F.array_compact(F.array(*arrays)))
    texts = F.transform(elements, lambda e: string_field(e, "$.text"))
    return F.filter(texts, lambda t: t.isNotNull())


def distinct_tags(raw: Column) -> Column:
    """Remove exact (case-sensitive) repeats and zero-length texts; blanks are kept."""
    return F.array_distinct(F.filter(raw, lambda t: F.length(t) > 0))


def normalise_tag(raw: Column) -> Column:
    """The counting key of a raw tag: its Unicode lower-case form, untrimmed, unnormalised."""
    return F.lower(raw)


def text_terms(text: Column) -> Column:
    """Distinct lower-cased terms of a text, split on non-word characters."""
    terms = F.split(F.lower(text), TERM_SEPARATOR)
    return F.array_distinct(F.filter(terms, lambda t: F.length(t) > 0))


def created_at(doc: Column) -> Column:
    """The status's own creation time, or null when missing or unparsable."""
    text = string_field(doc, "$.created_at")
    parsed = F.try_to_timestamp(F.substring(text, 5, 1 << 20), F.lit(CREATED_AT_FORMAT))
    return F.when(text.rlike(CREATED_AT_WEEKDAY), parsed)


def _make_deep_hashtag_texts():
    """Build the any-depth hashtag UDF; its helpers are nested so it ships by value."""

    def deep_texts(value: str) -> list[str]:
        """Strings under a 'text' key inside a 'hashtags' value inside an 'entities' value."""
        found: list[str] = []
        stack = [(json.loads(value), False, False)]
        while stack:
            node, in_entities, in_hashtags = stack.pop()
            if isinstance(node, dict):
                children = []
                for key, child in node.items():
                    if in_hashtags and key == "text" and isinstance(child, str):
                        found.append(child.encode("utf-8", "replace").decode())
                    children.append(
                        (child, in_entities or key == "entities", in_hashtags or (in_entities and key == "hashtags"))
                    )
                stack.extend(reversed(children))
            elif isinstance(node, list):
                stack.extend((child, in_entities, in_hashtags) for child in reversed(node))
        return found

    def run(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else deep_texts(v))

    return F.pandas_udf(run, ArrayType(StringType()))


# Hashtag texts at any depth of each payload, in document order, with repeats. Spark has
# no any-depth JSON path, so this walks the parsed document in Python; it runs Arrow-batched
# on the executors, only for payloads already known to be JSON objects.
deep_hashtag_texts = _make_deep_hashtag_texts()
