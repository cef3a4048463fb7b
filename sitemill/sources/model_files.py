"""Versioned model storage, with JSON serialization for models that consist of a few arrays."""

import json
from collections.abc import Mapping
from contextlib import AbstractContextManager

import numpy as np
from pyspark.sql import SparkSession

from sitemill.sources.files import Location

_ARRAY_FIELDS = {"dtype", "shape", "values"}


def create_next_version(
    spark: SparkSession, model_dir: str
) -> AbstractContextManager[str]:
    """Yield a staging path that is published as the next version in `model_dir` if the block succeeds."""
    versions = Location(spark, model_dir).names()
    return Location(
        spark, f"{model_dir}/{int(versions[-1]) + 1 if versions else 1:06}"
    ).published()


def get_latest_version_path(spark: SparkSession, model_dir: str) -> str:
    versions = Location(spark, model_dir).names()
    if not versions:
        raise FileNotFoundError(f"there is no model in {model_dir}")
    return f"{model_dir}/{versions[-1]}"


def write_model(
    spark: SparkSession, path: str, model_state: Mapping[str, object]
) -> None:
    """Serialize plain values and NumPy arrays to a new JSON file. Fails if the file already exists."""

    def encode_array(array: np.ndarray) -> dict:
        return {
            "dtype": str(array.dtype),
            "shape": array.shape,
            "values": array.ravel().tolist(),
        }

    Location(spark, path).write_text(json.dumps(model_state, default=encode_array))


def read_model(spark: SparkSession, path: str) -> dict:
    """Load the model state saved by `write_model`."""

    def decode_array(obj: dict) -> dict | np.ndarray:
        is_array = obj.keys() == _ARRAY_FIELDS
        return (
            np.array(obj["values"], obj["dtype"]).reshape(obj["shape"])
            if is_array
            else obj
        )

    return json.loads(Location(spark, path).read_text(), object_hook=decode_array)
