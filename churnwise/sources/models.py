"""Saving and loading fitted PipelineModels by name."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from churnwise.sources.sinks import exists


def save_model(model: PipelineModel, path: str) -> None:
    """Save, replacing an earlier model in the same folder."""
    model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> PipelineModel | None:
    """The model saved at ``path``, or None when nothing was saved there."""
    if not exists(spark, path):
        return None
    return PipelineModel.load(path)
