"""Classify visitors as robots or humans using behavioural features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    log,
    try_divide,
)

from sitemill.functions.times import period_start
from sitemill.learning.models import data_split, load_model, save_model
from sitemill.operators.ranking import deduplicate_records
from sitemill.plans.workspace import (
    materialize,
    resolve_output_folder,
    releases_working_tables,
)
from sitemill.sources.store import StoredTable
from sitemill.sources.tables import read_table

# Per-request predicates. Each feature is the fraction of a visitor's requests that match.
_REQUEST_FEATURES = {
    "declares_robot": "user_agent RLIKE '(?i)bot|crawl|spider|https?://'",
    "lacks_agent": "coalesce(user_agent, '') = ''",
    "lacks_referrer": "coalesce(referrer, '') = ''",
    "is_static": "startswith(uri, '/static/')",
    "has_query": "contains(uri, '?')",
    "is_head": "http_method = 'HEAD'",
    "is_post": "http_method = 'POST'",
    "is_cached": "http_status = 304",
    "is_refused": "http_status BETWEEN 400 AND 499",
    "is_at_night": "hour(ts) < 6",
}
# Features aggregated over all of a visitor's requests.
_ACTIVITY_FEATURES = {
    "volume": "ln(sum(requests))",
    "pace": "ln(avg(requests))",
    "peak_pace": "ln(max(requests))",
    "hours_of_day": "ln(bit_count(bit_or(shiftleft(1, hour(minute)))))",
}


def build_visitor_features(requests: DataFrame) -> DataFrame:
    """Return one row per visitor with `requests`, the `is_robot` label, `data_split` and the features.

    All features are built from sums, maxima or distinct counts, so partial aggregation prevents
    skew from high-volume robots.
    """
    flag_cols = (
        expr(f"coalesce({predicate}, false) AS {name}")
        for name, predicate in _REQUEST_FEATURES.items()
    )
    visitor_requests = requests.filter(col("visitor_id").isNotNull())
    minute_stats = (
        deduplicate_records(
            visitor_requests,
            "request_id",
            "visitor_id",
            "ts",
            "challenge_passed",
            *flag_cols,
        )
        .groupBy("visitor_id", period_start("ts", 1).alias("minute"))
        .agg(
            count("*").alias("requests"),
            F.max("challenge_passed").alias("has_passed"),
            *(count_if(name).alias(name) for name in _REQUEST_FEATURES),
        )
    )
    visitors = minute_stats.groupBy("visitor_id").agg(
        F.sum("requests").alias("requests"),
        (~F.max("has_passed")).alias("is_robot"),
        *(expr(f"sum({name}) / sum(requests) AS {name}") for name in _REQUEST_FEATURES),
        *(
            expr(f"{agg_expr} AS {name}")
            for name, agg_expr in _ACTIVITY_FEATURES.items()
        ),
    )
    site_variety = visitor_requests.groupBy("visitor_id").agg(
        log(count_distinct("site_id")).alias("site_variety")
    )
    return visitors.join(site_variety, "visitor_id").withColumn(
        "data_split", data_split("is_robot", "visitor_id")
    )


def train_robot_model(labelled: DataFrame) -> PipelineModel:
    stages = [
        VectorAssembler(
            inputCols=[*_REQUEST_FEATURES, *_ACTIVITY_FEATURES, "site_variety"],
            outputCol="features",
        ),
        LogisticRegression(regParam=0.05, maxIter=30, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(_with_label(labelled))


def score_visitors(model: PipelineModel, visitors: DataFrame) -> DataFrame:
    return model.transform(visitors).withColumn(
        "robot_score", vector_to_array(col("probability"))[1]
    )


def evaluate_robot_model(scored: DataFrame) -> DataFrame:
    """Return one row of metrics for labelled visitors: ROC AUC, and precision and recall at a 0.5 threshold."""
    scored = scored.dropna(subset="robot_score")
    auc = None
    if _has_both_labels(scored):
        auc = BinaryClassificationEvaluator(rawPredictionCol="robot_score").evaluate(
            _with_label(scored)
        )
    is_flagged = col("robot_score") >= 0.5
    true_positives = count_if(is_flagged & col("is_robot"))
    return scored.agg(
        count("*").alias("visitors"),
        count_if("is_robot").alias("robots"),
        lit(auc).cast("double").alias("area_under_roc"),
        try_divide(true_positives, count_if(is_flagged)).alias("precision"),
        try_divide(true_positives, count_if("is_robot")).alias("recall"),
    )


def _with_label(visitors: DataFrame) -> DataFrame:
    return visitors.withColumn("label", col("is_robot").cast("double"))


def _has_both_labels(labelled: DataFrame) -> bool:
    return bool(labelled.agg(F.min("is_robot") != F.max("is_robot")).first()[0])


@releases_working_tables
def robot_visitor_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a robot classifier on human verification results and score all visitors by their behaviour.

    Writes the `model`, the `scores` and the `quality` metrics for the test set.
    """
    output = resolve_output_folder(spark, output)
    visitors = materialize(
        build_visitor_features(read_table(spark, data_dir, "edge_requests"))
    )
    train = visitors.filter("data_split = 'train'")
    if _has_both_labels(train):
        save_model(spark, train_robot_model(train), f"{output}/model")
        scored = score_visitors(load_model(spark, f"{output}/model"), visitors)
    else:
        scored = visitors.withColumn("robot_score", lit(None).cast("double"))
    predictions = scored.select(
        "visitor_id", "requests", "is_robot", "data_split", "robot_score"
    )
    scores = StoredTable(spark, f"{output}/scores").overwrite(predictions).read()
    StoredTable(spark, f"{output}/quality").overwrite(
        evaluate_robot_model(scores.filter("data_split = 'test'"))
    )
    return scores
