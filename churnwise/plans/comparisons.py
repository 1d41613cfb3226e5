"""Comparisons of deployed models, request channels and customer profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.config import EXPORT_COLUMNS, ID_COLUMN, PROFILE_COLUMNS, TARGET_COLUMN
from churnwise.functions.ordering import latest_key
from churnwise.functions.scores import prediction_matches, utc_date
from churnwise.operators import metrics as M
from churnwise.operators.encoding import encode_label
from churnwise.operators.intervals import difference_intervals
from churnwise.operators.outcomes import logged_scores, settled_labels
from churnwise.plans.evaluation import PAIRS_SQL, pairs
from churnwise.plans.features import derived_features
from churnwise.plans.scoring import valid_completed_requests
from churnwise.sources.tables import read_outcomes, read_prediction_log, read_scoring_requests

CHANNEL_SCORE_MIX_SQL = """
SELECT channel, model_name, count(*) AS n_scores, avg(score) AS mean_probability
FROM (SELECT DISTINCT prediction_id, request_id, model_name, probability[2] AS score
      FROM prediction_log WHERE probability[2] IS NOT NULL)
JOIN (SELECT DISTINCT request_id, channel FROM scoring_requests) USING (request_id)
GROUP BY ALL
"""

# The area is the mean rank of leavers among all, ties sharing their mean rank.
CHAMPION_CHALLENGER_SQL = PAIRS_SQL + """
, latest AS (
  SELECT * FROM pairs
  QUALIFY row_number() OVER (PARTITION BY request_id, model_name ORDER BY scored_at DESC, prediction_id DESC) = 1
), shared AS (
  SELECT a.model_name AS model_a, b.model_name AS model_b, a.label, a.score AS score_a, b.score AS score_b,
         coalesce(a.predicted = a.label, false) AS right_a, coalesce(b.predicted = b.label, false) AS right_b
  FROM latest a JOIN latest b ON a.request_id = b.request_id AND a.model_name < b.model_name
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY model_a, model_b ORDER BY score_a)
              + (count(*) OVER (PARTITION BY model_a, model_b, score_a) - 1) / 2.0 AS rank_a,
            rank() OVER (PARTITION BY model_a, model_b ORDER BY score_b)
              + (count(*) OVER (PARTITION BY model_a, model_b, score_b) - 1) / 2.0 AS rank_b
  FROM shared
), summed AS (
  SELECT model_a, model_b, count(*) AS n_shared,
         count(*) FILTER (WHERE right_a AND right_b) AS both_right,
         count(*) FILTER (WHERE right_a AND NOT right_b) AS only_a_right,
         count(*) FILTER (WHERE right_b AND NOT right_a) AS only_b_right,
         count(*) FILTER (WHERE NOT right_a AND NOT right_b) AS both_wrong,
         sum(rank_a) FILTER (WHERE label = 1) AS ra, sum(rank_b) FILTER (WHERE label = 1) AS rb,
         (count(*) FILTER (WHERE label = 1))::DOUBLE AS p, (count(*) FILTER (WHERE label = 0))::DOUBLE AS n
  FROM ranked GROUP BY ALL
)
SELECT * EXCLUDE (ra, rb, p, n), CASE WHEN p * n > 0 THEN (ra - p * (p + 1) / 2) / (p * n) END AS auc_a,
       CASE WHEN p * n > 0 THEN (rb - p * (p + 1) / 2) / (p * n) END AS auc_b
FROM summed
"""

MODEL_METRICS_DRIFT_SQL = PAIRS_SQL + """
, dated AS (
  SELECT *, CAST(timezone('UTC', scored_at) AS DATE) AS day, CAST(date_trunc('week', timezone('UTC', scored_at)) AS DATE) AS week
  FROM pairs
), daily AS (
  SELECT model_name, week, day, count(*) AS n, avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM dated GROUP BY ALL
), ranked AS (
  SELECT model_name, week, label, rank() OVER (PARTITION BY model_name, week ORDER BY score)
         + (count(*) OVER (PARTITION BY model_name, week, score) - 1) / 2.0 AS r FROM dated
), areas AS (
  SELECT model_name, week, sum(r) FILTER (WHERE label = 1) AS r,
         (count(*) FILTER (WHERE label = 1))::DOUBLE AS p, (count(*) FILTER (WHERE label = 0))::DOUBLE AS n
  FROM ranked GROUP BY ALL
), weekly AS (
  SELECT d.model_name, d.week, sum(d.n) AS n_pairs, avg(d.accuracy) AS accuracy,
         any_value(CASE WHEN a.p * a.n > 0 THEN (a.r - a.p * (a.p + 1) / 2) / (a.p * a.n) END) AS auc_roc
  FROM daily d JOIN areas a USING (model_name, week) GROUP BY ALL
)
SELECT w.*, w.accuracy - e.accuracy AS accuracy_change, w.auc_roc - e.auc_roc AS auc_change
FROM weekly w LEFT JOIN weekly e ON w.model_name = e.model_name AND e.week = w.week - 7
"""


def channel_score_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Number of scores and mean leave probability of each request channel and
    model, to see whether all channels are scored alike.

    Redelivered requests and scores logged twice count once."""
    scores = logged_scores(read_prediction_log(spark, tables)).select("request_id", "prediction_id", "model_name", "score")
    requests = read_scoring_requests(spark, tables).select("request_id", "channel").distinct()
    return scores.join(requests, "request_id").distinct().groupBy("channel", "model_name").agg(
        F.count(F.lit(1)).alias("n_scores"), F.avg("score").alias("mean_probability"))


def shared_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Every two deployed models on the requests both scored: the outcome, both
    scores, and which of them was right.

    A model's latest score of a request counts.  A request has one such row for
    each model, so pairing them grows with the models, not with the rows."""
    key = latest_key("scored_at", "prediction_id")
    latest = pairs(spark, tables, ("model_name", "scored_at", "score", "predicted")).groupBy("request_id", "model_name").agg(
        F.max("label").alias("label"), F.max_by("score", key).alias("score"), F.max_by("predicted", key).alias("predicted"))

    def side(name: str) -> DataFrame:
        hit = F.coalesce(F.col("predicted") == F.col("label"), F.lit(False))
        return latest.select("request_id", F.col("model_name").alias(f"model_{name}"), F.col("label").alias(f"label_{name}"),
                             F.col("score").alias(f"score_{name}"), hit.alias(f"right_{name}"))

    return side("a").join(side("b"), "request_id").filter("model_a < model_b").withColumnRenamed("label_a", "label").drop("label_b")


def champion_challenger(spark: SparkSession, tables: str) -> DataFrame:
    """Every two deployed models on the requests both scored: how often each was
    right, and their exact ROC areas there."""
    models = ("model_a", "model_b")
    shared = shared_requests(spark, tables)
    counts = shared.groupBy(*models).agg(
        F.count(F.lit(1)).alias("n_shared"),
        F.count_if(F.expr("right_a and right_b")).alias("both_right"),
        F.count_if(F.expr("right_a and not right_b")).alias("only_a_right"),
        F.count_if(F.expr("right_b and not right_a")).alias("only_b_right"),
        F.count_if(F.expr("not right_a and not right_b")).alias("both_wrong"))
    scored = shared.select(*models, "label", F.explode(F.create_map(
        F.lit("a"), F.col("score_a"), F.lit("b"), F.col("score_b"))).alias("side", "score"))
    by = (*models, "side")
    areas = M.area_columns(M.score_points(scored, by), by).groupBy(*models).agg(
        *[F.max(F.when(F.col("side") == s, F.col("auc_roc"))).alias(f"auc_{s}") for s in ("a", "b")])
    return counts.join(areas, list(models))


def model_difference_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Differences in accuracy and ROC area of every two deployed models, and
    whether they are more than chance."""
    return difference_intervals(shared_requests(spark, tables))


def model_metrics_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Daily accuracy and exact ROC area of each deployed model by week (UTC,
    from Monday), and their change from the week before."""
    week = F.trunc("day", "week").alias("week")
    dated = pairs(spark, tables, ("model_name", "scored_at", "score", "predicted")).withColumn("day", utc_date("scored_at"))
    daily = dated.groupBy("model_name", "day").agg(
        F.count(F.lit(1)).alias("n"), F.avg(prediction_matches("predicted", "label")).alias("accuracy"))
    weekly = daily.groupBy("model_name", week).agg(F.sum("n").alias("n_pairs"), F.avg("accuracy").alias("accuracy"))
    by = ("model_name", "week")
    areas = M.area_columns(M.score_points(dated.select("model_name", week, "score", "label"), by), by).drop("auc_pr")
    earlier = Window.partitionBy("model_name").orderBy("week")
    follows = F.lag("week").over(earlier) == F.date_sub("week", 7)

    def change(column: str):
        return F.when(follows, F.col(column) - F.lag(column).over(earlier))

    return weekly.join(areas, list(by)).select(
        *by, "n_pairs", "accuracy", "auc_roc", change("accuracy").alias("accuracy_change"), change("auc_roc").alias("auc_change"))


def churn_by_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Churn rate of every profile value, and its ratio to the overall rate."""
    rows = encode_label(derived_features(spark, tables)).filter(F.col("label").isNotNull())
    flags = ("SeniorCitizen", "HasPremiumServices", "IsHighValue")
    texts = [c for c in (*PROFILE_COLUMNS, "TenureGroup") if rows.schema[c].dataType.typeName() == "string"]
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in texts],
                     *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").cast("string").alias("value")) for c in flags])
    counts = rows.select("label", F.inline(values)).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_customers"), F.count_if(F.col("label") == 1).alias("n_left"))
    overall = counts.groupBy("column_name").agg((F.sum("n_left") / F.sum("n_customers")).alias("overall"))
    rate = F.col("n_left") / F.col("n_customers")
    # One row for each profile column.
    return counts.join(F.broadcast(overall), "column_name").select(
        "column_name", "value", "n_customers", "n_left", rate.alias("churn_rate"),
        F.when(F.col("overall") > 0, rate / F.col("overall")).alias("lift"))


def outcome_training_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Valid scoring requests whose outcome is known, as labelled rows shaped
    like the customer export."""
    known = settled_labels(read_outcomes(spark, tables)).filter(F.col("label").isin(0, 1))
    churn = F.when(F.col("label") == 1, "Yes").otherwise("No").alias(TARGET_COLUMN)
    return valid_completed_requests(spark, tables).join(known, "request_id").select(
        "request_id", ID_COLUMN, *[c for c in EXPORT_COLUMNS if c in PROFILE_COLUMNS], churn)
