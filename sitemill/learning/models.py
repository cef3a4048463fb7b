"""Shared helpers for supervised jobs: a deterministic train/test split and model persistence."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, isnull, when

from sitemill.sources.model_files import get_latest_version_path, create_next_version


def data_split(label_col: str, id_col: str) -> Column:
    """Return 'unlabelled' for null labels, 'test' for ids divisible by 5 and 'train' otherwise."""
    return (
        when(isnull(label_col), "unlabelled")
        .when(col(id_col) % 5 == 0, "test")
        .otherwise("train")
    )


def save_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save a model as the next numbered version in `model_dir`, keeping earlier versions."""
    with create_next_version(spark, model_dir) as staging_path:
        model.save(staging_path)


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest model version that `save_model` wrote to `model_dir`."""
    return PipelineModel.load(get_latest_version_path(spark, model_dir))
