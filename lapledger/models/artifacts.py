"""Artifact storage for a model run's fitted parameters and evaluation metrics."""

from __future__ import annotations

import json
import logging

from pyspark.sql import SparkSession

from lapledger.runtime.files import SharedFolder
from lapledger.runtime.scratch import scratch_dir

logger = logging.getLogger(__name__)

# The low bits of a floating-point sum depend on row order. Fitted parameters are rounded to this
# many decimal places so that the same input gives exactly the same model.
PARAMETER_PLACES = 6


class ModelRun:
    """An artifact directory of small JSON documents. Use a new one for each run."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._files = SharedFolder(spark, str(path or scratch_dir(spark, "model")))

    def save(self, name: str, document: dict | list) -> None:
        self._files.publish_text(f"{name}.json", json.dumps(document, indent=2))

    def save_table(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame as Parquet, for parameters whose size grows with the data."""
        df.write.parquet(f"{self._files.path}/{name}.parquet")

    def load(self, name: str) -> dict | list:
        return json.loads(self._files.read_text(f"{name}.json"))

    def report(self, model_name: str, metrics: dict) -> None:
        """Log a model's evaluation metrics on held-out data and save them as ``metrics``."""
        logger.info("%s: %s", model_name, metrics)
        self.save("metrics", metrics)
