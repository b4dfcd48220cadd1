"""Groups of near-equal vectors, found by collisions of one-dimensional projections."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.operators.components import connected_components
from tagtrends.llm.store import stored

#: Width of a cell of a projection, in standard deviations of a random vector's.
CELL = 2.0
#: Vectors of one cell that a task compares at once; larger cells are split.
BLOCK = 1000


@lru_cache(8)
def directions(size: int, n: int, seed: int) -> np.ndarray:
    """``n`` random directions; projections of random unit vectors have deviation 1."""
    return np.random.default_rng(seed).standard_normal((size, n))


def tables_needed(width: int, cosine: float, recall: float = 0.999) -> int:
    """Sets of ``width`` projections among which a pair at ``cosine`` shares all cells of one, with probability ``recall``."""
    cells = CELL / math.sqrt(2 - 2 * cosine)
    one = math.erf(cells / math.sqrt(2)) - math.sqrt(2 / math.pi) * (1 - math.exp(-(cells**2) / 2)) / cells
    return math.ceil(math.log(1 - recall) / math.log1p(-(one**width)))


def near_vectors(vectors: DataFrame, cosine: float = 0.98, tables: int = 12, counted: int = 32) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``, and group what links connect.

    Takes ``vectors(vec_id, embedding, label)``; returns one row per vec_id: ``n_links``,
    ``component_id`` (the smallest vec_id within reach) and ``kept`` (vec_id = component_id).

    Projections are cut into cells, and vectors meet where they share the cells of one of
    ``tables`` sets of projections, or more where cells are narrow. Among them, ``counted`` more projections are sorted and
    each vector looks at a window around its own value; a pair seen in enough windows is
    verified in double precision. Windows and counts are such that a pair at ``cosine``
    passes with four standard deviations to spare, and shares a cell in some table with
    probability 0.999. Cells have more projections the more vectors there are, so the pairs
    to compare grow little faster than the vectors, copies aside; the sets grow in number with
    them, so that the probability holds at every size. A pair counts in the first
    table in which it meets, so links are summed without listing pairs.

    Null labels and ids, null, empty and zero vectors, and those with null or non-finite
    parts, link with nothing. Vectors of different length do not link. Rows that share a
    vec_id count once. Other columns are ignored.
    """
    distance = math.sqrt(2 - 2 * cosine)
    window = 1.5 * distance
    chance = math.erf(window / distance / math.sqrt(2))
    least = math.floor(counted * chance - 4 * math.sqrt(counted * chance * (1 - chance)))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("string").alias("label"))
    rows = rows.dropDuplicates(["vec_id"])
    usable = rows.where("vec_id is not null and label is not null and size(embedding) > 0 and not exists(embedding, x -> x is null)")
    largest = usable.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    width = max(1, round(math.log(largest / 20 + 1, 2.4)))  # a random pair shares a cell with probability 1 / 2.4
    tables = max(tables, tables_needed(width, cosine))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            frame["size"] = frame["embedding"].map(len)
            for size, group in frame.groupby("size"):
                values = np.stack(group["embedding"].to_numpy()).astype(np.float64)
                with np.errstate(all="ignore"):
                    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
                good = np.isfinite(unit).all(axis=1)
                group, values, unit = group[good], values[good], unit[good]
                if not len(group):
                    continue
                cells = np.floor(unit @ directions(size, tables * width, 1) / CELL + np.random.default_rng(2).random(tables * width)).astype(np.int64)
                keys = np.empty((len(group), tables), np.uint64)
                for t in range(tables):
                    own = pd.DataFrame(cells[:, t * width : (t + 1) * width]).assign(label=group["label"].to_numpy(), size=size, table=t)
                    keys[:, t] = pd.util.hash_pandas_object(own, index=False).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group["vec_id"]), pa.array([v.tobytes() for v in values]), pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))],
                    ["vec_id", "vector", "cells"],
                )

    placed = stored(usable.mapInArrow(cut, "vec_id long, vector binary, cells array<long>"), "cells")
    members = placed.select("vec_id", F.posexplode("cells").alias("table", "cell"))
    crowded = members.groupBy("table", "cell").agg(F.count("*").alias("n")).where("n > 1")
    parts = members.join(crowded, ["table", "cell"]).withColumn("parts", F.ceil(F.col("n") / BLOCK))
    parts = parts.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("parts"))).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pairs = parts.select("vec_id", "table", "cell", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))

    def link(block: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack([np.frombuffer(v) for v in block["vector"]])
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        n, seen = len(block), np.zeros(len(block) ** 2, np.int16)
        for values in (unit @ directions(unit.shape[1], counted, 3)).T:
            order = np.argsort(values)
            low, high = (np.searchsorted(values[order], values + side * window) for side in (-1, 1))
            size = high - low
            inside = np.repeat(low - (np.cumsum(size) - size), size) + np.arange(size.sum())
            seen[np.repeat(np.arange(n) * n, size) + order[inside]] += 1
        x, y = np.divmod(np.flatnonzero(seen >= least), n)
        cells, own = np.stack(block["cells"].to_numpy()), block["own"].to_numpy()
        across = block["a"].iloc[0] != block["b"].iloc[0]
        good = (x < y) & ((own[x] != own[y]) | (not across))
        x, y = x[good], y[good]
        good = (cells[x] == cells[y]).argmax(axis=1) == block["table"].iloc[0]
        x, y = x[good], y[good]
        good = np.einsum("ij,ij->i", unit[x], unit[y]) >= cosine
        x, y = x[good], y[good]
        ids = block["vec_id"].to_numpy()
        least_id = ids.copy()
        while True:
            before = least_id.copy()
            low = np.minimum(least_id[x], least_id[y])
            np.minimum.at(least_id, x, low)
            np.minimum.at(least_id, y, low)
            if (before == least_id).all():
                break
        links = np.bincount(np.concatenate([x, y]), minlength=n)
        return pd.DataFrame({"vec_id": ids, "n_links": links, "least": least_id})[links > 0]

    blocks = pairs.join(placed, "vec_id").groupBy("table", "cell", "a", "b")
    links = stored(blocks.applyInPandas(link, "vec_id long, n_links long, least long"), "vector-links")
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    total = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (
        rows.select("vec_id").join(total, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
    )
