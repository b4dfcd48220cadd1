"""Allowing or blocking web addresses by rules, and by how they are spelled."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrends.llm.store import stored

#: First and last character of every address that the models read.
BEGIN, STOP = "\x02", "\x03"
#: Weight of what a shorter context predicts, in observations; and of any one character.
PULL, ANY = 2.0, 1 / 256
#: Runs of characters that go to all tasks are more than this share of all places, so there
#: are at most 50,000 of them. The others meet their addresses in a shuffle.
OFTEN = 1 / 50_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def deciding_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host, path) that fits, as a struct, or null.

    A rule fits its host and all hosts below it, if the path starts with the rule's.
    """
    out = F.lit(None)
    for verdict, on, under in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == on) | host.endswith("." + on)) & path.startswith(under)
        out = F.when(fits, F.struct(F.lit(on + under).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], order: int = 4) -> DataFrame:
    """Add ``host, path, rule, verdict`` and ``score`` to ``pages(url)``.

    Addresses that a rule decides get its verdict and teach two character models, one of
    allowed and one of blocked addresses. A model predicts each character of host and path
    from up to ``order`` before it; longer contexts are pulled towards shorter ones, so
    unseen ones do no harm. ``score`` is the mean difference of log probability per
    character. The others are allowed if their score reaches the threshold that best parts
    a quarter of the known addresses, which the models did not learn from.

    Null addresses and those without ``://`` have an empty host and path and are judged by
    the end character alone. Equal addresses are judged once. If rules decide nothing, all
    scores are 0 and every address is allowed. Other columns stay as they are; columns of
    the result's names are replaced.
    """
    host, path = url_parts(F.col("url"))
    decided = pages.withColumn("_host", host).withColumn("_path", path)
    decided = decided.withColumn("_rule", deciding_rule(F.col("_host"), F.col("_path"), rules))
    site = F.concat("_host", "_path")
    sites = decided.groupBy(site.alias("site")).agg(F.first("_rule.verdict").alias("verdict"))
    held = F.crc32("site") % 4 == 0
    sites = stored(sites.withColumn("held", held), "addresses")

    whole = F.concat(F.lit(BEGIN * order), "site", F.lit(STOP))
    at = F.sequence(F.lit(1), F.length("site") + 1)
    spelled = sites.select("site", "verdict", "held", F.explode(F.transform(at, lambda i: whole.substr(i, F.lit(order + 1)))).alias("run"))
    teaches = lambda verdict: F.count_if((F.col("verdict") == verdict) & ~F.col("held"))
    runs = spelled.groupBy("run").agg(teaches("allow").alias("allow"), teaches("block").alias("block"), F.count("*").alias("n"))
    runs = stored(runs, "runs")

    # Files of addresses and runs are far smaller than their rows, so Spark would take tables
    # for small that do not fit the driver. Only those keyed by one character or none surely are.
    keyed = lambda table, length: table.hint("broadcast" if length < 2 else "merge")
    model = runs.select("run", "n", F.lit(ANY).alias("p_allow"), F.lit(ANY).alias("p_block"))
    for length in range(order + 1):
        tail, context = F.substring("run", order + 1 - length, length + 1), F.substring("run", order + 1 - length, length)
        seen = runs.groupBy(tail.alias("tail")).agg(F.sum("allow").alias("n_allow"), F.sum("block").alias("n_block"))
        total = runs.groupBy(context.alias("context")).agg(F.sum("allow").alias("all_allow"), F.sum("block").alias("all_block"))
        model = model.withColumn("tail", tail).withColumn("context", context)
        model = model.join(keyed(seen, length + 1), "tail").join(keyed(total, length), "context")
        learnt = [((F.col(f"n_{v}") + PULL * F.col(f"p_{v}")) / (F.col(f"all_{v}") + PULL)).alias(f"p_{v}") for v in ("allow", "block")]
        model = model.select("run", "n", *learnt)
    ratio = stored(model.select("run", "n", (F.log("p_allow") - F.log("p_block")).alias("ratio")), "run-ratios")
    places = ratio.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = F.broadcast(ratio.where(F.col("n") > places * OFTEN))
    at = spelled.select("site", "run")
    told = at.join(often, "run").unionByName(at.join(often, "run", "left_anti").join(ratio.hint("merge"), "run"))
    scores = told.groupBy("site").agg(F.avg("ratio").alias("score"))
    scores = stored(sites.join(scores.hint("merge"), "site"), "address-scores")

    # Shares of known addresses from each hundredth upwards; the widest lead sets the threshold.
    step = F.floor(F.col("score") * 100)
    known = scores.where("held and verdict is not null").groupBy(step.alias("step"))
    table = known.agg(F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block")).collect()
    totals = [max(1, sum(r[v] for r in table)) for v in ("allow", "block")]
    lead = lambda s: sum(r.allow / totals[0] - r.block / totals[1] for r in table if r.step >= s)
    threshold = reduce(lambda a, b: b if lead(b) > lead(a) else a, sorted(r.step for r in table), 0) / 100

    scores = scores.select(F.col("site").alias("_site"), F.col("score").alias("_score"))
    judged = decided.withColumn("_site", site).join(scores.hint("merge"), "_site")
    method = F.when(F.col("_score") >= threshold, "allow").otherwise("block")
    columns = {"host": "_host", "path": "_path", "rule": "_rule.rule", "score": "_score"}
    judged = judged.withColumns({k: F.col(v) for k, v in columns.items()} | {"verdict": F.coalesce("_rule.verdict", method)})
    return judged.drop("_host", "_path", "_rule", "_site", "_score")
