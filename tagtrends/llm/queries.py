"""The operators over the tables of one folder, with the parameters of production runs.

Each function takes the session and the folder that holds ``<table>.parquet``, works on the
whole table and returns one row per input row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrends.llm import collocations, decontamination, importance, mixing, near_duplicates, prefix_trie, repeated_bytes, token_files, toxicity, url_filter, vectors
from tagtrends.llm.store import stored
from tagtrends.session import work_path


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table. Rows with whole texts are large, so fewer of them go to Python at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the ids that a model must not learn from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == part


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and the one of it to keep."""
    return near_duplicates.near_duplicates(table(spark, base_dir, "documents"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of the sources to target weights takes of each document."""
    mixed = mixing.mix_sources(table(spark, base_dir, "documents"), weights=(3, 1, 2), budget=1.5, repeats=2)
    return mixed.select("doc_id", "mix.*")


def tokenized_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place, size and checksum in the token files written from all of them."""
    return token_digest(spark, table(spark, base_dir, "documents"), tokenizer_dir)


def token_digest(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write token files of ``docs`` to a fresh shared folder and read each document back."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = work_path(spark, "token-files")
    files = stored(token_files.write_token_files(docs, folder, tokenizer, end_id=2), "token-file-list")
    return token_files.read_token_files(files, folder)


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that repeat benchmark passages, and the items they come from."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_passages(docs, table(spark, base_dir, "benchmark"), window=10)
    hit = decontamination.covered_words(F.col("found.spans"))
    items = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "found.n_words",
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


#: Verdict, host and path of the address rules.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and the rule that says so."""
    pages = table(spark, base_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-equal vectors of each vector's label: how many, and the group they form."""
    return vectors.near_vectors(table(spark, base_dir, "embeddings"), cosine=0.98)


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A sample of the documents that favours those like the ones labelled good.

    As large a share is kept as the labels call good.
    """
    labels = table(spark, base_dir, "labels").where("quality is not null")
    share = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    return importance.resample(table(spark, base_dir, "documents"), labels.where("quality = 1"), share)


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability that each document is toxic; a quarter of the ids is never learnt from."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out(4, 2)))
    scored = docs.select("doc_id", held_out(4, 2).alias("held_out"), toxicity.toxicity(model, docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


#: Probability from which a document counts as toxic.
TOXIC = 0.3


def conversation_openings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trie of all conversations, after each took over the opening of its family's first one."""
    return prefix_trie.conversation_trie(shared_openings(table(spark, base_dir, "conversations")))


def shared_openings(conversations: DataFrame, family: int = 5, longest: int = 8) -> DataFrame:
    """Conversations that start like the first of their family, as ``conv_id, place, role, text``.

    Of every ``family`` successive ids the first lends its first h turns to all, and each goes
    on with its own turns after its first h; h is 0 to ``longest``, by a hash of the id. A
    conversation left without turns has one row without a place. Null turns come first.
    """
    order = [F.col("turn").asc_nulls_first(), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    turns = conversations.where("conv_id is not null").select(
        "conv_id", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)).alias("place"), "role", "text"
    )
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (longest + 1)
    known = turns.groupBy("conv_id").agg(F.lit(None).cast("int").alias("place"))
    own = turns.where(F.col("place") > taken)
    lent = turns.where((F.col("conv_id") % family == 0) & (F.col("place") <= longest))
    lent = lent.withColumn("conv_id", F.explode(F.sequence(F.col("conv_id"), F.col("conv_id") + family - 1)))
    lent = lent.where(F.col("place") <= taken).join(known.select("conv_id"), "conv_id", "left_semi")
    return lent.unionByName(own).unionByName(known, allowMissingColumns=True)


def strongest_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of 2 to 4 words in each language."""
    return collocations.collocations(table(spark, base_dir, "documents"), least=30, top=2000)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that earlier ones hold."""
    cut = repeated_bytes.without_repeats(table(spark, base_dir, "documents"), width=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
