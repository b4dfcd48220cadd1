"""Mixing documents of several sources to target shares, with bounded repetition."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrends.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"
#: A pattern's seeded order is first cut into 2 ** PART_BITS parts, to find where its quota ends.
PART_BITS = 12


def target_sizes(sizes: dict[str | None, int], weights: Sequence[float], budget: float, repeats: int) -> dict[str | None, float]:
    """Share ``budget`` times all words among sources by weight, none above ``repeats`` times its size.

    Sources in code point order, null last, take the weights in turn. What a source cannot
    use is shared again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, targets = budget * sum(sizes.values()), {}
    while open_ := [s for s in order if s not in targets]:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > repeats * sizes[s]]
        for s in full or open_:
            targets[s] = float(repeats * sizes[s]) if full else unit * weight[s]
            left -= targets[s]
    return targets


def route_words(patterns: dict[tuple, int], targets: dict[str | None, float], repeats: int) -> dict[tuple, int]:
    """Words that each membership pattern gives, by minimum-cost flow.

    A pattern (the sources that its documents belong to) can supply its words once for
    nothing, a second time at cost 1, a third time at cost 2 and so on; sources draw from
    their patterns up to their targets. Each round sends words along a cheapest path of
    what is left, which may take back earlier choices.
    """
    graph: dict[object, list[int]] = {}
    edges: list[list] = []  # [to, capacity, cost]; an edge and its reverse stand side by side

    def connect(a: object, b: object, capacity: int, cost: int) -> None:
        for start, end, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            graph.setdefault(start, []).append(len(edges))
            edges.append([end, room, price])

    supply = {}
    for pattern, size in patterns.items():
        supply[pattern] = len(edges)
        for again in range(repeats):
            connect("start", ("pattern", pattern), size, again)
        for source in pattern:
            connect(("pattern", pattern), ("source", source), repeats * size, 0)
    for source, target in targets.items():
        connect(("source", source), "end", round(target), 0)
    while True:
        cost, via, queue = {"start": 0}, {}, deque(["start"])
        while queue:
            node = queue.popleft()
            for e in graph.get(node, ()):
                to, room, price = edges[e]
                if room and cost[node] + price < cost.get(to, 1 << 60):
                    cost[to], via[to] = cost[node] + price, e
                    queue.append(to)
        if "end" not in cost:
            return {p: sum(edges[e + 1 + 2 * i][1] for i in range(repeats)) for p, e in ((p, e) for p, e in supply.items())}
        path, node = [], "end"
        while node != "start":
            path.append(via[node])
            node = edges[via[node] ^ 1][0]
        sent = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= sent
            edges[e ^ 1][1] += sent


def mix_sources(
    docs: DataFrame,
    source: Column | None = None,
    weights: Sequence[float] = (3, 1, 2),
    budget: float = 1.5,
    repeats: int = 2,
    seed: int = 0,
    into: str = "mix",
) -> DataFrame:
    """Add column ``into`` to ``docs``: how many words a mix to target weights takes of each.

    ``source`` (default: the column of that name) is a document's source or an array of
    sources it belongs to. Size is the number of words. The fields of the column are ``size``;
    ``source_size`` and ``target``, summed over the document's sources; and ``taken``, a
    whole multiple of the size, ``repeats`` times at most.

    Sizes are summed by membership pattern, and a minimum-cost flow decides how many words
    each pattern gives. All its documents are taken as many whole times as that holds;
    the rest goes to documents in an order drawn from ``seed`` and the doc_id, as far as
    they fit, and to the one more that then comes nearest. Reruns agree.

    Null and empty texts have size 0 and nothing taken. A null source, or an empty array,
    is a source of its own. Rows that share a doc_id share their place in the order. No
    rows, no rows. Other columns stay as they are; an input column named ``into`` is replaced.
    """
    spark = docs.sparkSession
    of = F.col("source") if source is None else source
    listed = docs.select(of.alias("s")).schema["s"].dataType.typeName() == "array"
    members = F.sort_array(F.array_distinct(of)) if listed else F.array(of)
    members = F.when(F.size(members) > 0, members).otherwise(F.array(F.lit(None).cast("string"))).cast("array<string>")
    pattern = F.to_json(members)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.struct(F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1).alias("u"), F.col("doc_id").cast("long").alias("id"))

    sizes = stored(docs.select(pattern.alias("pattern"), size.alias("size"), draw.alias("draw")), "sizes")
    patterns = {tuple(json.loads(r.pattern)): r.n for r in sizes.groupBy("pattern").agg(F.sum("size").alias("n")).collect()}
    totals: dict[str | None, int] = {}
    for own, n in patterns.items():
        for s in own:
            totals[s] = totals.get(s, 0) + n
    targets = target_sizes(totals, weights, budget, repeats)
    given = route_words(patterns, targets, repeats)
    quotas = spark.createDataFrame(
        [(list(p), sum(totals[s] for s in p), float(sum(targets[s] for s in p)), *divmod(given[p], max(n, 1))) for p, n in patterns.items()],
        "members array<string>, source_size long, target double, times long, rest long",
    ).withColumn("pattern", F.to_json("members"))

    # Where in its order a pattern's rest is used up: first the part, then the document.
    part = F.shiftrightunsigned(F.col("draw.u"), 63 - PART_BITS)
    running = Window.partitionBy("pattern").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("pattern", part.alias("part")).agg(F.sum("size").alias("n"))
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(running), F.lit(0))).join(quotas.select("pattern", "rest"), "pattern")
    last = parts.where("before <= rest and before + n > rest").select("pattern", "part", "before", "rest")
    order = Window.partitionBy("pattern").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    inside = sizes.withColumn("part", part).join(last, ["pattern", "part"])
    inside = inside.withColumn("gap", F.col("rest") - F.col("before") - F.sum("size").over(order) + F.col("size")).where("gap < size")
    cut = inside.groupBy("pattern").agg(F.min("draw").alias("cut"), F.min_by("gap", "draw").alias("gap"))
    cut = stored(cut, "cuts")
    spare = sizes.join(cut, "pattern").where("draw >= cut and draw.id is not null and abs(size - gap) < gap")
    spare = spare.groupBy("pattern").agg(F.min_by("draw", F.struct(F.abs(F.col("size") - F.col("gap")), "draw")).alias("extra"))
    plan = quotas.join(cut, "pattern", "left").join(spare, "pattern", "left")
    plan = stored(plan.select(F.col("pattern").alias("_pattern"), F.struct("source_size", "target", "times", "cut", "extra").alias("_plan")), "plan")

    more = F.coalesce(draw < F.col("_plan.cut"), F.lit(False)) | F.coalesce(draw == F.col("_plan.extra"), F.lit(False))
    taken = size * (F.col("_plan.times") + more.cast("long"))
    mix = F.struct(size.alias("size"), "_plan.source_size", "_plan.target", taken.alias("taken"))
    return docs.withColumn("_pattern", pattern).join(plan, "_pattern").withColumn(into, mix).drop("_pattern", "_plan")
