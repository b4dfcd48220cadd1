"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes the session, the documents that the stage before it kept and the folder of
the other tables. Its result is written to the shared folder and read again by the next
one, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.llm import decontamination, mixing, near_duplicates, queries, toxicity
from tagtrends.llm.store import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are not toxic, judged by a model learnt from the labels."""
    labels = queries.table(spark, base_dir, "labels").where(~queries.held_out(4, 2))
    return docs.where(toxicity.toxicity(toxicity.fit_toxicity(docs, labels), docs) < queries.TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies. Rows without a doc_id stay."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id")
    unique = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return unique.unionByName(docs.where("doc_id is null"))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages they share with benchmark items."""
    clean = decontamination.decontaminate(docs, queries.table(spark, base_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_targets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as a mix of the sources takes them: not at all, once or twice."""
    into = "_".join(["mix", *docs.columns])  # no column of the input has this name
    mixed = mixing.mix_sources(docs, weights=(3, 1, 2), budget=1.5, repeats=2, into=into).where(F.col(into).taken > 0)
    times = F.sequence(F.lit(1), (F.col(into).taken / F.col(into).size).cast("int"))
    return mixed.withColumn(into, F.explode(times)).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token files of all documents, and each document's place in them."""
    return queries.token_digest(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("mixing", mix_to_targets),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = queries.table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"stage-{name}")
    return docs
