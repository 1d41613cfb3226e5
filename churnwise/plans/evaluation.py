"""Evaluation of deployed models against settled outcomes.

Every job pairs each distinct successful logged score with its request's
settled outcome (see ``operators.outcomes.scored_pairs``) and aggregates per
model.  Oracles below are DuckDB statements of the same results, written
independently (ranks and lags instead of bucketed running totals).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import CampaignEconomics
from churnwise.operators import metrics as M
from churnwise.operators.outcomes import scored_pairs
from churnwise.sources.tables import read_outcomes, read_prediction_log
from churnwise.sources.workspace import Workspace

# DuckDB: distinct successful scores paired with settled outcomes.
PAIRS_SQL = """
WITH settled AS (
  SELECT request_id, actual AS label FROM (
    SELECT request_id, actual,
           row_number() OVER (PARTITION BY request_id ORDER BY recorded_at DESC, outcome_id DESC) AS rn
    FROM churn_outcomes WHERE actual IS NOT NULL) WHERE rn = 1
), pairs AS (
  SELECT DISTINCT p.prediction_id, p.request_id, p.model_name, p.scored_at,
         p.probability[2] AS score, p.prediction AS predicted, s.label
  FROM prediction_log p JOIN settled s ON p.request_id = s.request_id
  WHERE p.probability IS NOT NULL AND p.probability[2] IS NOT NULL
)
"""

CONFUSION_SQL = PAIRS_SQL + """
, conf AS (
  SELECT model_name,
         count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
         count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
         count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg
  FROM pairs GROUP BY model_name
)
"""

CONFUSION_MATRIX_SQL = CONFUSION_SQL + "SELECT model_name, tn, fp, fn, tp FROM conf"

CLASSIFICATION_METRICS_SQL = CONFUSION_SQL + """
, r AS (
  SELECT model_name, tn::DOUBLE tn, fp::DOUBLE fp, fn::DOUBLE fn, tp::DOUBLE tp, n::DOUBLE n,
         n_pos::DOUBLE n_pos, n_neg::DOUBLE n_neg,
         CASE WHEN tp+fp > 0 THEN tp/(tp+fp) ELSE 0 END p1, CASE WHEN n_pos > 0 THEN tp/n_pos ELSE 0 END r1,
         CASE WHEN tn+fn > 0 THEN tn/(tn+fn) ELSE 0 END p0, CASE WHEN n_neg > 0 THEN tn/n_neg ELSE 0 END r0
  FROM conf
), f AS (
  SELECT *, CASE WHEN p1+r1 > 0 THEN 2*p1*r1/(p1+r1) ELSE 0 END f1_1,
            CASE WHEN p0+r0 > 0 THEN 2*p0*r0/(p0+r0) ELSE 0 END f1_0 FROM r
)
SELECT model_name, (tp+tn)/n AS accuracy,
       (n_neg*p0 + n_pos*p1)/n AS precision,
       (n_neg*r0 + n_pos*r1)/n AS recall,
       (n_neg*f1_0 + n_pos*f1_1)/n AS f1,
       p1 AS precision_pos, r1 AS recall_pos, f1_1 AS f1_pos
FROM f
"""

SENSITIVITY_SPECIFICITY_SQL = CONFUSION_SQL + """
SELECT model_name,
       CASE WHEN tp+fn > 0 THEN tp::DOUBLE/(tp+fn) ELSE 0 END AS sensitivity,
       CASE WHEN tn+fp > 0 THEN tn::DOUBLE/(tn+fp) ELSE 0 END AS specificity
FROM conf
"""

MCC_SQL = CONFUSION_SQL + """
SELECT model_name,
       CASE WHEN (tp+fp)::DOUBLE*(tp+fn)*(tn+fp)*(tn+fn) > 0
            THEN (tp::DOUBLE*tn - fp::DOUBLE*fn) / sqrt((tp+fp)::DOUBLE*(tp+fn)*(tn+fp)*(tn+fn))
            ELSE 0 END AS mcc
FROM conf
"""

CAMPAIGN_ROI_SQL = CONFUSION_SQL + """
SELECT model_name, tp*1000*0.30 AS revenue_saved, (tp+fp)*100.0 AS campaign_cost,
       fn*1000.0 AS revenue_lost, tp*1000*0.30 - (tp+fp)*100.0 AS net_benefit,
       CASE WHEN tp+fp > 0 THEN 100.0*(tp*1000*0.30 - (tp+fp)*100.0)/((tp+fp)*100.0) ELSE 0 END AS roi_percentage
FROM conf
"""

POINTS_SQL = PAIRS_SQL + """
, pts AS (
  SELECT model_name, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM pairs GROUP BY model_name, score
), cum AS (
  SELECT *, sum(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS tp,
            sum(neg) OVER (PARTITION BY model_name ORDER BY score DESC) AS fp,
            sum(neg) OVER (PARTITION BY model_name ORDER BY score ASC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS neg_below,
            sum(pos) OVER (PARTITION BY model_name) AS P, sum(neg) OVER (PARTITION BY model_name) AS N
  FROM pts
)
"""

ROC_CURVE_SQL = POINTS_SQL + """
SELECT model_name, score AS threshold, fp::DOUBLE/N AS fpr, tp::DOUBLE/P AS tpr FROM cum WHERE P > 0 AND N > 0
UNION ALL
SELECT DISTINCT model_name, NULL::DOUBLE, 0.0, 0.0 FROM cum WHERE P > 0 AND N > 0
"""

# Mann-Whitney form: a leaver outranks the stayers below it, ties count half.
AUC_ROC_SQL = POINTS_SQL + """
SELECT model_name,
       CASE WHEN max(P) > 0 AND max(N) > 0
            THEN sum(pos * (coalesce(neg_below, 0) + 0.5 * neg))::DOUBLE / (max(P)::DOUBLE * max(N)) END AS auc_roc
FROM cum GROUP BY model_name
"""

AUC_PR_SQL = POINTS_SQL + """
, pr AS (
  SELECT model_name, P, tp::DOUBLE/P AS recall, tp::DOUBLE/(tp+fp) AS precision, score FROM cum WHERE P > 0
), steps AS (
  SELECT model_name, recall - coalesce(lag(recall) OVER w, 0) AS dr,
         precision + coalesce(lag(precision) OVER w, precision) AS ps
  FROM pr WINDOW w AS (PARTITION BY model_name ORDER BY score DESC)
)
SELECT m.model_name, a.auc_pr FROM (SELECT DISTINCT model_name FROM pairs) m
LEFT JOIN (SELECT model_name, sum(dr * ps / 2) AS auc_pr FROM steps GROUP BY model_name) a USING (model_name)
"""

PR_CURVE_SQL = POINTS_SQL + """
SELECT model_name, score AS threshold, tp::DOUBLE/P AS recall, tp::DOUBLE/(tp+fp) AS precision FROM cum WHERE P > 0
"""

THRESHOLD_SWEEP_SQL = POINTS_SQL + """
, t AS (SELECT model_name, score AS threshold, tp, fp, P - tp AS fn, N - fp AS tn FROM cum),
p AS (SELECT *, CASE WHEN tp+fp > 0 THEN tp::DOUBLE/(tp+fp) ELSE 0 END AS precision_pos,
                CASE WHEN tp+fn > 0 THEN tp::DOUBLE/(tp+fn) ELSE 0 END AS recall_pos FROM t)
SELECT model_name, threshold, tp, fp, fn, tn, precision_pos, recall_pos,
       CASE WHEN precision_pos + recall_pos > 0 THEN 2*precision_pos*recall_pos/(precision_pos+recall_pos) ELSE 0 END AS f1_pos,
       tp*1000*0.30 - (tp+fp)*100.0 AS net_benefit
FROM p
"""

CALIBRATION_BINS_SQL = PAIRS_SQL + """
SELECT model_name, least(floor(score * 10), 9)::INT AS bin, count(*) AS n, avg(score) AS mean_score,
       avg(label::DOUBLE) AS observed_rate
FROM pairs GROUP BY ALL
"""

RISK_TIER_OUTCOMES_SQL = PAIRS_SQL + """
SELECT model_name, CASE WHEN score >= 0.7 THEN 'high' WHEN score >= 0.4 THEN 'medium' ELSE 'low' END AS risk_tier,
       count(*) AS n_scored, count(*) FILTER (WHERE label = 1) AS n_left,
       (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) AS churn_rate
FROM pairs GROUP BY ALL
"""

_LABELS_ONLY = ("model_name", "predicted")


def pairs(spark: SparkSession, tables: str, columns=("model_name", "score", "predicted")) -> DataFrame:
    """Distinct successful scores paired with settled outcomes, carrying
    only ``columns`` besides the keys and the label."""
    return scored_pairs(read_prediction_log(spark, tables), read_outcomes(spark, tables), columns)


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    return M.confusion_counts(pairs(spark, tables, _LABELS_ONLY)).select("model_name", *M.CONFUSION)


def classification_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return M.classification_metrics(M.confusion_counts(pairs(spark, tables, _LABELS_ONLY)))


def sensitivity_specificity(spark: SparkSession, tables: str) -> DataFrame:
    return M.sensitivity_specificity(M.confusion_counts(pairs(spark, tables, _LABELS_ONLY)))


def mcc(spark: SparkSession, tables: str) -> DataFrame:
    return M.mcc(M.confusion_counts(pairs(spark, tables, _LABELS_ONLY)))


def campaign_roi(spark: SparkSession, tables: str) -> DataFrame:
    return M.campaign_roi(M.confusion_counts(pairs(spark, tables, _LABELS_ONLY)))


def roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    return M.roc_curve(M.score_points(pairs(spark, tables)))


def auc_roc(spark: SparkSession, tables: str) -> DataFrame:
    return M.area_columns(M.score_points(pairs(spark, tables))).select("model_name", "auc_roc")


def auc_pr(spark: SparkSession, tables: str) -> DataFrame:
    return M.area_columns(M.score_points(pairs(spark, tables))).select("model_name", "auc_pr")


def pr_curve(spark: SparkSession, tables: str) -> DataFrame:
    return M.pr_curve(M.score_points(pairs(spark, tables)))


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    return M.threshold_sweep(M.score_points(pairs(spark, tables)))


def calibration_bins(spark: SparkSession, tables: str) -> DataFrame:
    return M.calibration_bins(pairs(spark, tables))


def risk_tier_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    from churnwise.functions.scores import risk_tier
    p = pairs(spark, tables)
    return p.groupBy("model_name", risk_tier("score").alias("risk_tier")).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("label") == 1).alias("n_left"),
    ).withColumn("churn_rate", F.col("n_left") / F.col("n_scored"))


def model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    return M.model_comparison(M.metric_table(pairs(spark, tables)))


def export_metrics(spark: SparkSession, tables: str, econ: CampaignEconomics = CampaignEconomics()) -> DataFrame:
    """Write the nested metric record of every model as JSON (one record per
    model, replacing an earlier report) and return the report read back."""
    record = M.export_record(M.metric_table(pairs(spark, tables), econ=econ))
    path = Workspace(spark, tables).report("deployed_model_metrics")
    record.write.mode("overwrite").json(path)
    return spark.read.schema(record.schema).json(path)
