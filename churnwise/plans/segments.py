"""Customer segments for targeted campaigns."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from churnwise.config import ID_COLUMN
from churnwise.plans.features import derived_features

TRAITS = ("tenure", "MonthlyCharges", "TotalCharges", "TotalServices")


def customer_segments(spark: SparkSession, tables: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Every customer row with its segment of similar tenure, spending and service
    use: k-means over the four values, each divided by its standard deviation."""
    rows = derived_features(spark, tables).select(ID_COLUMN, *TRAITS)
    steps = Pipeline(stages=[
        VectorAssembler(inputCols=list(TRAITS), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="traits"),
        KMeans(featuresCol="traits", predictionCol="segment", k=k, seed=seed, maxIter=200, tol=1e-6),
    ])
    return steps.fit(rows).transform(rows).drop("raw", "traits")
