"""Encoding of the enriched customer table into model input vectors.

Roles follow types: string columns are categorical, numbers are numeric; the
id and target are neither.  Levels are counted in one grouped pass over all
categorical columns at once (map-side combined) and numbered by falling
frequency with ties in code-point order.

They grow with the data, so they stay a table: rows are encoded by joins with
it and hold only their filled slots.  A saved model has its levels in itself,
as its classifier has a weight for each; for it the same table becomes Spark
ML's StringIndexerModel, OneHotEncoder, VectorAssembler and StandardScaler.
"""

from __future__ import annotations

import uuid

from pyspark.ml.feature import OneHotEncoder, StandardScaler, StandardScalerModel, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.config import ID_COLUMN, NEGATIVE_LABEL, POSITIVE_LABEL, TARGET_COLUMN, SplitSettings
from churnwise.operators.running import running_total
from churnwise.sources.sinks import read_feature_table
from churnwise.sources.workspace import ensure_checkpoint_dir

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
INDEX_SUFFIX = "__idx"
VECTOR_SUFFIX = "__vec"
AT_SUFFIX = "__at"
RAW_FEATURES = "features_raw"
FEATURES = "features"


def column_roles(df: DataFrame, id_col: str = ID_COLUMN, target: str = TARGET_COLUMN):
    """[(position, column_name, role)] in schema order, id and target left out."""
    out = []
    for f in df.schema.fields:
        if f.name in (id_col, target):
            continue
        if isinstance(f.dataType, T.StringType):
            role = "categorical"
        elif isinstance(f.dataType, NUMERIC_TYPES):
            role = "numeric"
        else:
            role = "ignored"
        out.append((len(out), f.name, role))
    return out


def roles_frame(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame(column_roles(df), "position int, column_name string, role string")


def split_roles(df: DataFrame):
    roles = column_roles(df)
    cats = [name for _, name, role in roles if role == "categorical"]
    nums = [name for _, name, role in roles if role == "numeric"]
    return cats, nums


def level_frequencies(df: DataFrame, categorical, **measures: Column) -> DataFrame:
    """(column_name, level, frequency, index) for every non-null level.

    One unpivoting projection feeds one grouped count.  ``measures`` are
    conditions on the other columns; each adds a count of the rows that hold
    the level and meet it."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in categorical
    ])
    counts = (
        df.select(F.inline(pairs), *[condition.alias(name) for name, condition in measures.items()])
        .filter(F.col("level").isNotNull())
        .groupBy("column_name", "level")
        .agg(F.count(F.lit(1)).alias("frequency"), *[F.count_if(name).alias(name) for name in measures])
    )
    ranked = running_total(counts.withColumn("_falling", -F.col("frequency")), F.lit(1), ("_falling", "level"), ("column_name",), "index")
    return ranked.drop("_falling").withColumn("index", F.col("index").cast("int"))


#: Levels of a column are sent to every executor up to this size; beyond it, rows are shuffled to their levels.
BROADCAST_BYTES = 32 << 20


class LevelEncoding:
    """The levels of a set of rows with their slots and spreads, and rows encoded by them.

    Spreads are sample deviations over the rows that meet the condition
    ``fitted`` and miss no number.  A slot without spread scales to 0, a missing
    number stays NaN.  Columns in ``others`` are no features.
    """

    def __init__(self, rows: DataFrame, fitted: str = "true", others: tuple[str, ...] = ()):
        ensure_checkpoint_dir(rows.sparkSession)
        self.categorical, self.numeric = split_roles(rows.drop(*others))
        numbers = F.array(*[F.col(c).cast("double") for c in self.numeric])
        complete = F.expr(fitted) & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x))
        spread = rows.filter(complete).agg(F.count(F.lit(1)).alias("n"), *[F.stddev_samp(c).alias(c) for c in self.numeric]).first()
        n = float(spread["n"])
        self._spreads = {c: spread[c] or 0.0 for c in self.numeric}
        held = F.col("fitted").cast("double")
        variance = held * (n - held) / (n * (n - 1)) if n > 1 else F.lit(0.0)
        found = level_frequencies(rows, self.categorical, fitted=complete)
        self.levels = found.withColumn("spread", F.sqrt(variance)).drop("fitted").checkpoint()
        # One row for each column.
        sizes = {r["column_name"]: r for r in self.levels.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("width"), F.sum(F.octet_length("level") + 64).alias("bytes")).collect()}
        self.widths = {c: sizes[c]["width"] if c in sizes else 0 for c in self.categorical}
        self._bytes = {c: sizes[c]["bytes"] if c in sizes else 0 for c in self.categorical}
        self.first_slots, self.width = {}, len(self.numeric)
        for c in self.categorical:
            self.first_slots[c] = self.width
            self.width += self.widths[c]

    def slots(self) -> DataFrame:
        """(slot, source_column, level, spread); numeric slots have a null level."""
        spark = self.levels.sparkSession
        numbers = spark.createDataFrame([(i, c, None, self._spreads[c]) for i, c in enumerate(self.numeric)], "slot int, source_column string, level string, spread double")
        if not self.categorical:
            return numbers
        first = F.create_map(*[F.lit(x) for pair in self.first_slots.items() for x in pair])
        return numbers.unionByName(self.levels.select((first[F.col("column_name")] + F.col("index")).alias("slot"), F.col("column_name").alias("source_column"), "level", "spread"))

    def located(self, rows: DataFrame) -> DataFrame:
        """rows with each categorical column's ``<column>__at``: index and spread of its level, null for null and unseen values."""
        for c in self.categorical:
            side = self.levels.filter(F.col("column_name") == c).select(F.col("level").alias("_level"), F.struct("index", "spread").alias(c + AT_SUFFIX))
            rows = rows.join(F.broadcast(side) if self._bytes[c] <= BROADCAST_BYTES else side, F.col(c) == F.col("_level"), "left").drop("_level")
        return rows

    def positions(self, rows: DataFrame, id_col: str = ID_COLUMN) -> DataFrame:
        """One row per row and categorical column: block width and the value's place in it, null for all zeros."""
        return self.located(rows).select(id_col, F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(self.widths[c]).cast("int").alias("width"), F.col(c + AT_SUFFIX)["index"].alias("position"))
            for c in self.categorical])))

    def _number(self, c: str, scaled: bool) -> Column:
        value = F.coalesce(F.col(c).cast("double"), F.lit(float("nan")))
        return value * _factor(F.lit(self._spreads[c])) if scaled else value

    def _filled(self, c: str, scaled: bool) -> Column:
        return _factor(F.col(c + AT_SUFFIX)["spread"]) if scaled else F.lit(1.0)

    def sparse(self, rows: DataFrame, keep, scaled: bool = True) -> DataFrame:
        """``keep`` and ``features``: the filled slots of each row and their values, in the layout of a stored sparse vector."""
        entries = [F.struct(F.lit(i).alias("slot"), self._number(c, scaled).alias("value")) for i, c in enumerate(self.numeric)]
        entries += [F.struct((self.first_slots[c] + F.col(c + AT_SUFFIX)["index"]).alias("slot"), self._filled(c, scaled).alias("value")) for c in self.categorical]
        filled = F.filter(F.array(*entries), lambda e: e["slot"].isNotNull() & (e["value"] != 0))
        return self.located(rows).select(*keep, filled.alias("_filled")).select(*keep, F.struct(
            F.lit(0).cast("tinyint").alias("type"), F.lit(self.width).cast("int").alias("size"),
            F.col("_filled.slot").alias("indices"), F.col("_filled.value").alias("values")).alias(FEATURES))

    def dense(self, rows: DataFrame, keep, scaled: bool = False) -> DataFrame:
        """``keep`` and ``features``: an array with every slot, for readers that want them all.

        Rows are stored with their filled slots and read back as vectors, which
        give the whole array at once instead of joining it from a part for each column."""
        path = f"{ensure_checkpoint_dir(rows.sparkSession)}/vectors-{uuid.uuid4().hex}"
        filled = self.sparse(rows, keep, scaled)
        filled.write.parquet(path)
        return read_feature_table(rows.sparkSession, path, filled.columns, as_vectors=False)


def _factor(spread: Column) -> Column:
    return F.when(spread > 0, 1.0 / spread).otherwise(0.0)


class CategoryIndexer:
    """One multi-column StringIndexerModel holding our level order, with
    null and unseen values at index k (``keep``).

    The label arrays differ in length, so they are handed to the JVM as a
    jagged String[][] (PySpark's list-of-lists constructor pads them)."""

    def __init__(self, categorical, labels):
        self.categorical = list(categorical)
        self.labelsArray = [list(labels[c]) for c in self.categorical]
        self.model = _multi_column_indexer(self.labelsArray, self.categorical)
        self.stages = [self.model]

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)


def _multi_column_indexer(label_arrays, categorical) -> StringIndexerModel:
    from pyspark import SparkContext
    sc = SparkContext._active_spark_context
    gateway, jvm = sc._gateway, sc._jvm
    jstring = jvm.java.lang.String
    outer = gateway.new_array(jstring, len(label_arrays), 0)
    for i, labels in enumerate(label_arrays):
        inner = gateway.new_array(jstring, len(labels))
        for j, label in enumerate(labels):
            inner[j] = label
        outer[i] = inner
    java_model = jvm.org.apache.spark.ml.feature.StringIndexerModel(outer)
    model = StringIndexerModel(java_model)
    return model.setInputCols(list(categorical)).setOutputCols(
        [c + INDEX_SUFFIX for c in categorical]).setHandleInvalid("keep")


def fit_indexer(levels: DataFrame, categorical) -> CategoryIndexer:
    """Indexers from the level table.  Only the labels (model state, one per
    distinct level) reach the driver."""
    rows = levels.select("column_name", "level", "index").collect()
    labels = {c: [] for c in categorical}
    for r in sorted(rows, key=lambda r: (r["column_name"], r["index"])):
        labels[r["column_name"]].append(r["level"])
    return CategoryIndexer(categorical, labels)


def fit_one_hot(indexed: DataFrame, categorical):
    """Width-k blocks: the dropped last slot is the null/unseen bucket, so an
    unseen value encodes as all zeros.  Fitted from column metadata only."""
    enc = OneHotEncoder(
        inputCols=[c + INDEX_SUFFIX for c in categorical],
        outputCols=[c + VECTOR_SUFFIX for c in categorical],
        dropLast=True,
    )
    return enc.fit(indexed)


def assembler(numeric, categorical) -> VectorAssembler:
    """Numerics first (null becomes NaN), then the one-hot blocks."""
    return VectorAssembler(
        inputCols=list(numeric) + [c + VECTOR_SUFFIX for c in categorical],
        outputCol=RAW_FEATURES,
        handleInvalid="keep",
    )


def without_nan(df: DataFrame, column: str = RAW_FEATURES) -> DataFrame:
    return df.filter(~F.exists(vector_to_array(column), lambda x: F.isnan(x)))


def fit_scaler(assembled: DataFrame):
    """Unit sample deviation per slot, no centring; fitted on rows holding no
    NaN.  A slot with zero deviation scales to 0."""
    scaler = StandardScaler(inputCol=RAW_FEATURES, outputCol=FEATURES, withMean=False, withStd=True)
    return scaler.fit(without_nan(assembled))


def scaler_model(spreads: list[float]) -> StandardScalerModel:
    """A scaler with known deviations, one for each slot."""
    from pyspark import SparkContext
    sc = SparkContext._active_spark_context
    jvm = sc._jvm

    def vector(values):
        array = sc._gateway.new_array(jvm.double, len(values))
        for i, value in enumerate(values):
            array[i] = value
        return jvm.org.apache.spark.ml.linalg.Vectors.dense(array)

    java_model = jvm.org.apache.spark.ml.feature.StandardScalerModel(
        "scaler_" + uuid.uuid4().hex[:12], vector(spreads), vector([0.0] * len(spreads)))
    return StandardScalerModel(java_model).setInputCol(RAW_FEATURES).setOutputCol(FEATURES)


def preparation_stages(slots: DataFrame, rows: DataFrame) -> list:
    """The stages that give enriched rows the features of a slot table, for use in a saved model.

    Labels and deviations become model state here: the classifier that follows
    has a weight or a split point for each slot as well.  Of ``rows`` only the
    schema is used."""
    found = slots.orderBy("slot").collect()
    categorical, numeric = split_roles(rows)
    labels = {c: [] for c in categorical}
    for r in found[len(numeric):]:
        labels[r["source_column"]].append(r["level"])
    indexer = CategoryIndexer(categorical, labels)
    one_hot_model = fit_one_hot(indexer.transform(rows.limit(0)), categorical)
    return [*indexer.stages, one_hot_model, assembler(numeric, categorical), scaler_model([r["spread"] for r in found])]


def encode_label(df: DataFrame, target: str = TARGET_COLUMN, positive: str = POSITIVE_LABEL,
                 negative: str = NEGATIVE_LABEL) -> DataFrame:
    """label 1.0 for exactly ``positive``, 0.0 for exactly ``negative``, else null."""
    t = F.col(target)
    label = F.when(t == positive, F.lit(1.0)).when(t == negative, F.lit(0.0)).otherwise(F.lit(None).cast("double"))
    return df.withColumn("label", label)


def uniform_draw(columns, seed: int, tag: str):
    """A deterministic draw in [0, 1) from a row's content: the same row gets
    the same draw however the table is partitioned."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *[F.col(c) for c in columns])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def assign_split(df: DataFrame, settings: SplitSettings = SplitSettings(), columns=None) -> DataFrame:
    """'train' with probability ``train_ratio``, else 'test'; not stratified."""
    cols = list(columns or df.columns)
    u = uniform_draw(cols, settings.seed, "split")
    return df.withColumn("split", F.when(u < settings.train_ratio, "train").otherwise("test"))


def assign_stratified_split(df: DataFrame, settings: SplitSettings = SplitSettings(), columns=None) -> DataFrame:
    """'train' or 'test' with the train share exact to one row within each label.

    Rows get places in a random order of their label that depends on their
    content only, and the first ``train_ratio`` of them are 'train'.  Rows equal
    in ``columns`` take neighbouring places."""
    cols = list(columns or df.columns)
    drawn = df.withColumn("_draw", F.xxhash64(F.lit(settings.seed), F.lit("stratified"), *[F.col(c) for c in cols]))
    placed = running_total(drawn, F.lit(1), ("_draw", *cols), ("label",), "_place")
    # One row for each label.
    sizes = df.groupBy(F.col("label").alias("_label")).agg(F.round(F.count(F.lit(1)) * settings.train_ratio).alias("_train"))
    split = F.when(F.col("_place") < F.col("_train"), "train").otherwise("test")
    return placed.join(F.broadcast(sizes), F.col("label").eqNullSafe(F.col("_label"))).withColumn("split", split).select(*df.columns, "split")


def assign_folds(df: DataFrame, folds: int, seed: int, columns) -> DataFrame:
    u = uniform_draw(list(columns), seed, "fold")
    return df.withColumn("fold", F.least(F.floor(u * folds), F.lit(folds - 1)).cast("int"))


def split_summary(split_rows: DataFrame) -> DataFrame:
    return split_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.lit(100.0) * F.avg("label")).alias("churn_pct"),
    )
