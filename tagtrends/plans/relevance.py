"""Is a message about its topic? A text classifier learned from hand labels with Spark ML.

Features are hashed tokens: the stored topic, how many of that topic's own keyword phrases
the text matches (alone and crossed with the topic), and whether the status is a retweet.
Word-level features were tried and overfit the few labels. A logistic regression learns
from the majority label of each labelled message. Scores of labelled messages come from
models that did not see them (k-fold, folds by a hash of the record id), so their quality
can be measured honestly; other messages are scored by a model trained on all labels.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.functions import payload as P
from tagtrends.operators import keywords as K
from tagtrends.operators import messages as M
from tagtrends.plans import inputs
from tagtrends.session import cut_lineage, work_path

FOLDS = 5
NUM_FEATURES = 1 << 12


def majority_labels(labels: DataFrame) -> DataFrame:
    """Per record id, the majority of its non-null labels; ties and all-null give no row."""
    votes = labels.where(F.col("label").isNotNull()).groupBy("msg_id").agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).alias("neg"),
    )
    return votes.where(F.col("pos") != F.col("neg")).select(
        "msg_id", (F.col("pos") > F.col("neg")).cast("double").alias("label")
    )


def status_features(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """One row per status record: ``msg_id``, ``fold`` and the token array ``tokens``.

    Tokens say which topic the record was published to, whether its text matches that
    topic's own keywords (and how many of its phrases), and whether it is a retweet.
    """
    facts = M.message_facts(messages).where(F.col("kind") == "status").select("msg_id", "topic")
    parsed = M.parse_messages(messages.select("msg_id", "value")).dropDuplicates(["msg_id"])
    text = P.string_field(F.col("doc"), "$.text")
    shape = parsed.select("msg_id", F.coalesce(text.startswith("RT @"), F.lit(False)).alias("retweet"))
    names = topics.select("topic_id", F.col("name").alias("topic"))
    own = (
        K.phrase_matches(messages, K.topic_phrases(topics))
        .join(names, "topic_id")
        .groupBy("msg_id", "topic")
        .agg(F.count(F.lit(1)).alias("n_phrases"))
    )
    rows = facts.join(shape, "msg_id", "left").join(own, ["msg_id", "topic"], "left")
    topic = F.coalesce("topic", F.lit(""))
    matched = F.coalesce(F.col("n_phrases"), F.lit(0)).cast("string")
    tokens = F.array(
        F.concat(F.lit("topic:"), topic),
        F.concat(F.lit("phrases:"), matched),
        F.concat(F.lit("phrases:"), topic, F.lit(":"), matched),
        F.concat(F.lit("retweet:"), F.coalesce(F.col("retweet"), F.lit(False)).cast("string")),
    )
    out = rows.select("msg_id", tokens.alias("tokens"))
    return out.withColumn("fold", F.pmod(F.xxhash64("msg_id"), F.lit(FOLDS)).cast("int"))


def _pipeline() -> Pipeline:
    features = HashingTF(numFeatures=NUM_FEATURES, inputCol="tokens", outputCol="features", binary=True)
    model = LogisticRegression(regParam=0.01, elasticNetParam=0.0, maxIter=30)
    return Pipeline(stages=[features, model])


def _probability(scored: DataFrame) -> DataFrame:
    return scored.select("msg_id", vector_to_array("probability")[1].alias("p_on_topic"))


def _training_data(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    messages = inputs.messages(spark, base_dir)
    feats = cut_lineage(status_features(messages, inputs.topics(spark, base_dir)))
    labelled = cut_lineage(feats.join(majority_labels(inputs.relevance_labels(spark, base_dir)), "msg_id"))
    return feats, labelled


def train_relevance_classifier(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Fit the classifier, save it, and report held-out quality per fold.

    Returns one row per fold (``fold, n_train, n_test, auc``) plus ``fold = -1`` for the
    final model trained on every label, saved under ``path`` (or a fresh shared folder).
    """
    feats, labelled = _training_data(spark, base_dir)
    evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC")
    rows = []
    for k in range(FOLDS):
        train, test = labelled.where(F.col("fold") != k), labelled.where(F.col("fold") == k)
        model = _pipeline().fit(train)
        rows.append((k, train.count(), test.count(), float(evaluator.evaluate(model.transform(test)))))
    final = _pipeline().fit(labelled)
    final.write().overwrite().save(path or work_path(spark, "relevance-model"))
    rows.append((-1, labelled.count(), 0, None))
    return spark.createDataFrame(rows, "fold int, n_train bigint, n_test bigint, auc double")


def score_message_relevance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each status message is about its topic.

    Labelled messages get out-of-fold scores; the others the model fitted on all labels.
    """
    feats, labelled = _training_data(spark, base_dir)
    held_out = []
    for k in range(FOLDS):
        model: PipelineModel = _pipeline().fit(labelled.where(F.col("fold") != k))
        held_out.append(_probability(model.transform(labelled.where(F.col("fold") == k))))
    scored = held_out[0]
    for part in held_out[1:]:
        scored = scored.unionByName(part)
    final = _pipeline().fit(labelled)
    unlabelled = feats.join(labelled.select("msg_id"), "msg_id", "left_anti")
    return scored.unionByName(_probability(final.transform(unlabelled)))
