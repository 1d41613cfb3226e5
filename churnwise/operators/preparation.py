"""A pipeline stage that cleans customer rows and adds the derived features.

Saved inside every model's PipelineModel, so a scoring job applies exactly
the cleaning and feature rules the model was trained with.  It is idempotent
on cleaned rows, so the same stage serves training (already cleaned rows)
and scoring (raw requests).  Row-wise only: no de-duplication, no fitting.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, functions as F

from churnwise.config import PROFILE_COLUMNS
from churnwise.operators import cleaning as C
from churnwise.operators.features import add_derived_features


class CustomerPreparer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Coerce, fill, trim and cast, then add the derived features."""

    tenureGroups = Param(Params._dummy(), "tenureGroups", "add the TenureGroup band",
                         typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, tenureGroups: bool = True):
        super().__init__()
        self._setDefault(tenureGroups=True)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = C.coerce_total_charges(dataset) if _is_text(dataset, "TotalCharges") else dataset
        out = C.fill_total_from_monthly(out)
        out = C.fill_nulls_by_type(out, only=PROFILE_COLUMNS)
        out = C.cast_columns(C.trim_text_columns(out, only=PROFILE_COLUMNS))
        return add_derived_features(out, self.getOrDefault(self.tenureGroups))


class FiniteFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Give the classifier 0.0 for each NaN slot of the feature vector.

    A charge of -1 or less has no logarithm; with this stage such customers are
    fitted, scored and counted like all others.  The stored feature tables keep NaN."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        finite = array_to_vector(F.transform(vector_to_array("features"), lambda x: F.nanvl(x, F.lit(0.0))))
        # The text of a sparse vector lists its filled slots only, so looking for NaN there takes no longer in wide
        # vectors.  Other vectors stay as they are, which keeps sparse ones sparse.
        missing = F.col("features").cast("string").contains("NaN")
        return dataset.withColumn("features", F.when(missing, finite).otherwise(F.col("features")))


def _is_text(df: DataFrame, name: str) -> bool:
    return name in df.columns and df.schema[name].dataType.typeName() == "string"
