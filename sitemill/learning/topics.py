"""Classify articles into editor-defined topics.

The model is naive Bayes over each document's distinct words. It is a table with one row per training
word, built by an aggregation and applied by a join. Each word's topic distribution is smoothed towards
the overall topic proportions, so that words seen once or twice can't outweigh informative ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    col,
    collect_list,
    concat_ws,
    count,
    create_map,
    exp,
    explode,
    lit,
    log,
    log1p,
    map_from_entries,
    struct,
    when,
)

from sitemill.functions.text import words
from sitemill.learning.models import data_split
from sitemill.operators.joins import salted_lookup_join
from sitemill.plans.sizing import repartition_if_small
from sitemill.plans.workspace import materialize, resolve_output_folder, working_tables
from sitemill.sources.store import StoredTable
from sitemill.sources.tables import read_table

# A sentinel term appended to every document. Its weights are the topics' log priors.
_BIAS_TERM = ""
_PRIOR_TEXTS = 20


def with_terms(articles: DataFrame) -> DataFrame:
    """Replace `title` and `body` with `terms`, the model's input column."""
    terms = array_append(
        array_distinct(words(concat_ws(" ", "title", "body"))), _BIAS_TERM
    )
    return articles.withColumn("terms", terms).drop("title", "body")


def train_topic_model(labelled: DataFrame) -> DataFrame:
    """Return each `term` with its `weights` by `topic`. Only counts are summed, so training is deterministic."""
    term_counts = materialize(
        labelled.select("topic", explode("terms").alias("term"))
        .groupBy("term", "topic")
        .count()
    )
    topic_totals = dict(term_counts.groupBy("topic").sum("count").collect())
    topic_shares = create_map(
        *(
            lit(item)
            for topic, n in topic_totals.items()
            for item in (topic, n / sum(topic_totals.values()))
        )
    )
    word_weight = log1p(col("count") / (_PRIOR_TEXTS * topic_shares[col("topic")]))
    weight = when(col("term") == _BIAS_TERM, log("count")).otherwise(word_weight)
    return term_counts.groupBy("term").agg(
        map_from_entries(collect_list(struct("topic", weight))).alias("weights")
    )


def predict_topics(model: DataFrame, articles: DataFrame) -> DataFrame:
    """Return each article's `predicted_topic` and its posterior probability, `confidence`."""
    topics = sorted(model.filter(col("term") == _BIAS_TERM).first()["weights"])
    terms = articles.select("article_id", explode("terms").alias("term"))
    # Round so that floating-point summation order doesn't affect tie-breaking.
    scores = array(
        *(F.round(F.sum(col("weights")[topic]), 9) for topic in topics)
    ).alias("scores")
    max_score = array_max("scores")
    return (
        salted_lookup_join(terms, model, ["term"], ["article_id"])
        .groupBy("article_id")
        .agg(scores)
        .select(
            "article_id",
            lit(topics)[array_position("scores", max_score) - 1].alias(
                "predicted_topic"
            ),
            (
                1
                / aggregate(
                    "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
                )
            ).alias("confidence"),
        )
    )


def article_topic_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on editor-labelled articles and predict a topic for every article.

    Writes the `model`, the `predictions`, and the `accuracy` and `confusion` matrix for the test set.
    """
    output = resolve_output_folder(spark, output)
    articles = with_terms(
        repartition_if_small(read_table(spark, data_dir, "articles"), "article_id")
    )
    split_col = data_split("topic", "article_id").alias("data_split")
    with working_tables():
        articles = materialize(
            articles.select("article_id", "topic", split_col, "terms")
        )
        train = articles.filter("data_split = 'train'")
        if train.isEmpty():
            scored = articles.selectExpr(
                "*", "string(NULL) AS predicted_topic", "double(NULL) AS confidence"
            )
        else:
            model = (
                StoredTable(spark, f"{output}/model")
                .overwrite(train_topic_model(train))
                .read()
            )
            scored = articles.join(predict_topics(model, articles), "article_id")
        predictions = (
            StoredTable(spark, f"{output}/predictions")
            .overwrite(scored.drop("terms"))
            .read()
        )

    test = predictions.filter("data_split = 'test'")
    confusion_matrix = test.groupBy("topic", "predicted_topic").agg(
        count("*").alias("articles")
    )
    accuracy = test.selectExpr(
        "count(*) AS articles", "avg(int(topic = predicted_topic)) AS accuracy"
    )
    StoredTable(spark, f"{output}/confusion").overwrite(confusion_matrix)
    StoredTable(spark, f"{output}/accuracy").overwrite(accuracy)
    return predictions.drop("topic")
