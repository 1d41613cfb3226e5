"""Classification metrics over (label, score, predicted) pairs.

Everything is grouped by the caller's key columns (the model name by
default), so one pass covers every model.  Curves and areas are exact: pairs
are first reduced to one row per distinct score, and running totals over
falling scores are computed inside fixed score-range buckets, then shifted by
the totals of the higher buckets.  No window ever holds all rows of a model,
so a model with billions of distinct scores still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import MODEL_ORDER, CampaignEconomics
from churnwise.functions.scores import safe_ratio

BY = ("model_name",)
# Score-range buckets for running totals; bounds the rows of each window
# partition, and the per-model offset table, whatever the data size.
CURVE_BUCKETS = 1 << 20


CONFUSION = ("tn", "fp", "fn", "tp")


def confusion_counts(pairs: DataFrame, by=BY, label="label", predicted="predicted") -> DataFrame:
    """The four confusion counts, plus the pair totals (``n``, ``n_pos``,
    ``n_neg``) that shares are taken of: a pair whose prediction is missing
    is in no cell but still counts as a pair."""
    y, p = F.col(label), F.col(predicted)
    return pairs.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == 1).alias("n_pos"),
        F.count_if(y == 0).alias("n_neg"),
    )


def _d(c):
    return F.col(c).cast("double")


def _f1(p, r):
    return F.when((p + r) > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))


def classification_columns(conf: DataFrame) -> dict:
    """Accuracy; per-class precision, recall and F1 (0 on zero denominators);
    their averages weighted by label share; and the class-1 values."""
    tn, fp, fn, tp = _d("tn"), _d("fp"), _d("fn"), _d("tp")
    n, n_pos, n_neg = _d("n"), _d("n_pos"), _d("n_neg")
    p1, r1 = safe_ratio(tp, tp + fp), safe_ratio(tp, n_pos)
    p0, r0 = safe_ratio(tn, tn + fn), safe_ratio(tn, n_neg)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    w1, w0 = safe_ratio(n_pos, n), safe_ratio(n_neg, n)
    return {
        "accuracy": safe_ratio(tp + tn, n),
        "precision": w0 * p0 + w1 * p1,
        "recall": w0 * r0 + w1 * r1,
        "f1": w0 * f1_0 + w1 * f1_1,
        "precision_pos": p1,
        "recall_pos": r1,
        "f1_pos": f1_1,
    }


def classification_metrics(conf: DataFrame, by=BY) -> DataFrame:
    cols = classification_columns(conf)
    return conf.select(*by, *[v.alias(k) for k, v in cols.items()])


def sensitivity_specificity(conf: DataFrame, by=BY) -> DataFrame:
    tn, fp, fn, tp = _d("tn"), _d("fp"), _d("fn"), _d("tp")
    return conf.select(
        *by, safe_ratio(tp, tp + fn).alias("sensitivity"), safe_ratio(tn, tn + fp).alias("specificity")
    )


def mcc_column():
    """Matthews correlation in doubles, so the product of the four marginal
    totals cannot overflow; 0 when that product is 0."""
    tn, fp, fn, tp = _d("tn"), _d("fp"), _d("fn"), _d("tp")
    den = F.sqrt(tp + fp) * F.sqrt(tp + fn) * F.sqrt(tn + fp) * F.sqrt(tn + fn)
    return F.when(den > 0, (tp * tn - fp * fn) / den).otherwise(F.lit(0.0))


def mcc(conf: DataFrame, by=BY) -> DataFrame:
    return conf.select(*by, mcc_column().alias("mcc"))


def roi_columns(econ: CampaignEconomics = CampaignEconomics()) -> dict:
    tp, fp, fn = _d("tp"), _d("fp"), _d("fn")
    saved = tp * F.lit(econ.lifetime_value) * F.lit(econ.success_rate)
    cost = (tp + fp) * F.lit(econ.contact_cost)
    net = saved - cost
    return {
        "revenue_saved": saved,
        "campaign_cost": cost,
        "revenue_lost": fn * F.lit(econ.lifetime_value),
        "net_benefit": net,
        "roi_percentage": F.when(cost > 0, F.lit(100.0) * net / cost).otherwise(F.lit(0.0)),
    }


def campaign_roi(conf: DataFrame, by=BY, econ: CampaignEconomics = CampaignEconomics()) -> DataFrame:
    return conf.select(*by, *[v.alias(k) for k, v in roi_columns(econ).items()])


# ---- exact curves -----------------------------------------------------------------

def score_points(pairs: DataFrame, by=BY, score="score", label="label",
                 buckets: int = CURVE_BUCKETS) -> DataFrame:
    """One row per key and distinct score: label counts at that score (pos,
    neg), counts at or above it (tp, fp), and the key's totals (P, N)."""
    s = F.col(score)
    bucket = F.least(F.greatest(F.floor(s * F.lit(buckets)), F.lit(0)), F.lit(buckets - 1)).cast("long")
    grouped = pairs.groupBy(*by, bucket.alias("_bucket"), s.alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )
    inside = (
        Window.partitionBy(*by, "_bucket").orderBy(F.col("score").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    grouped = grouped.select(
        *by, "_bucket", "score", "pos", "neg",
        F.sum("pos").over(inside).alias("_tp_in"),
        F.sum("neg").over(inside).alias("_fp_in"),
    )
    totals = grouped.groupBy(*by, "_bucket").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    higher = (
        Window.partitionBy(*by).orderBy(F.col("_bucket").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by, "_bucket",
        F.coalesce(F.sum("_bp").over(higher), F.lit(0)).alias("_tp_off"),
        F.coalesce(F.sum("_bn").over(higher), F.lit(0)).alias("_fp_off"),
        F.sum("_bp").over(whole).alias("P"),
        F.sum("_bn").over(whole).alias("N"),
    )
    return grouped.join(offsets, [*by, "_bucket"]).select(
        *by, "score", "pos", "neg",
        (F.col("_tp_in") + F.col("_tp_off")).alias("tp"),
        (F.col("_fp_in") + F.col("_fp_off")).alias("fp"),
        "P", "N",
    )


def _precision(tp, fp):
    return F.when((tp + fp) > 0, tp.cast("double") / (tp + fp).cast("double"))


def area_columns(points: DataFrame, by=BY) -> DataFrame:
    """Exact trapezoid areas under the ROC and precision-recall curves.

    ROC: each distinct score adds neg * (tp + tp_before) / 2 / (P * N).
    PR: each score adds pos / P times the mean of its precision and the
    previous point's; the curve starts at recall 0 with the precision of the
    highest score.  Null ROC area with one label only; null PR area without
    positives.
    """
    tp, fp, pos, neg = F.col("tp"), F.col("fp"), F.col("pos"), F.col("neg")
    tp_prev, fp_prev = tp - pos, fp - neg
    prec = _precision(tp, fp)
    prec_prev = F.coalesce(_precision(tp_prev, fp_prev), prec)
    roc_part = neg.cast("double") * (F.lit(2.0) * tp.cast("double") - pos.cast("double"))
    pr_part = pos.cast("double") * (prec + prec_prev) / F.lit(2.0)
    g = points.groupBy(*by).agg(
        F.sum(roc_part).alias("_roc"), F.sum(pr_part).alias("_pr"),
        F.first("P").alias("P"), F.first("N").alias("N"),
    )
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    return g.select(
        *by,
        F.when((P > 0) & (N > 0), F.col("_roc") / (F.lit(2.0) * P * N)).alias("auc_roc"),
        F.when(P > 0, F.col("_pr") / P).alias("auc_pr"),
    )


def roc_curve(points: DataFrame, by=BY) -> DataFrame:
    """(fpr, tpr) per distinct score, plus the origin with a null threshold;
    keys holding one label only get no rows."""
    both = points.filter((F.col("P") > 0) & (F.col("N") > 0))

    def point(threshold: Column, fpr: Column, tpr: Column) -> Column:
        return F.struct(threshold.alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))

    own = point(F.col("score"), F.col("fp") / F.col("N"), F.col("tp") / F.col("P"))
    # The highest score of a key brings the origin along.
    highest = (F.col("tp") == F.col("pos")) & (F.col("fp") == F.col("neg"))
    origin = point(F.lit(None).cast("double"), F.lit(0.0), F.lit(0.0))
    return both.select(*by, F.inline(F.when(highest, F.array(origin, own)).otherwise(F.array(own))))


def pr_curve(points: DataFrame, by=BY) -> DataFrame:
    """(recall, precision) per distinct score for keys with positives."""
    return points.filter(F.col("P") > 0).select(
        *by, F.col("score").alias("threshold"),
        (F.col("tp") / F.col("P")).alias("recall"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
    )


def threshold_sweep(points: DataFrame, by=BY, econ: CampaignEconomics = CampaignEconomics()) -> DataFrame:
    """Confusion counts, class-1 F1 and campaign net benefit when every pair
    scoring at or above a threshold counts as a predicted leaver."""
    tp, fp = F.col("tp"), F.col("fp")
    fn, tn = F.col("P") - tp, F.col("N") - fp
    prec, rec = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn)
    net = (tp.cast("double") * F.lit(econ.lifetime_value) * F.lit(econ.success_rate)
           - (tp + fp).cast("double") * F.lit(econ.contact_cost))
    return points.select(
        *by, F.col("score").alias("threshold"),
        tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn"),
        prec.alias("precision_pos"), rec.alias("recall_pos"), _f1(prec, rec).alias("f1_pos"),
        net.alias("net_benefit"),
    )


def calibration_bins(pairs: DataFrame, by=BY, score="score", label="label", bins: int = 10) -> DataFrame:
    s = F.col(score)
    b = F.least(F.floor(s * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return pairs.groupBy(*by, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(s).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"),
    )


# ---- records and comparisons ------------------------------------------------------

def metric_table(pairs: DataFrame, by=BY, econ: CampaignEconomics = CampaignEconomics(),
                 buckets: int = CURVE_BUCKETS) -> DataFrame:
    """Every metric of every key in one row: areas, classification metrics,
    MCC, confusion counts and campaign money terms (flat columns)."""
    conf = confusion_counts(pairs, by)
    areas = area_columns(score_points(pairs, by, buckets=buckets), by)
    cls = classification_columns(conf)
    tn, fp, fn, tp = _d("tn"), _d("fp"), _d("fn"), _d("tp")
    flat = conf.select(
        *by, *CONFUSION,
        *[v.alias(k) for k, v in cls.items()],
        safe_ratio(tp, tp + fn).alias("sensitivity"),
        safe_ratio(tn, tn + fp).alias("specificity"),
        mcc_column().alias("mcc"),
        *[v.alias(k) for k, v in roi_columns(econ).items()],
    )
    return flat.join(areas, list(by), "left")


def model_rank_column(model="model_name", order=MODEL_ORDER):
    """Position of a model name in the tie-breaking order; others go last."""
    expr = F.lit(len(order))
    for i, name in reversed(list(enumerate(order))):
        expr = F.when(F.col(model) == name, F.lit(i)).otherwise(expr)
    return expr


def mark_best(table: DataFrame, metric: str = "f1", by: str = "model_name",
              require_positive: bool = True) -> DataFrame:
    """is_best is true on exactly one row: the highest ``metric`` (above 0 when
    ``require_positive``), ties to the first model in the standard order.
    The table holds one row per model, so a global window is cheap here."""
    m = F.col(metric)
    eligible = m.isNotNull() & (m > 0) if require_positive else m.isNotNull()
    w = Window.orderBy(eligible.desc(), m.desc_nulls_last(), model_rank_column(by), F.col(by))
    ranked = table.withColumn("_rn", F.row_number().over(w))
    return ranked.withColumn("is_best", (F.col("_rn") == 1) & eligible).drop("_rn")


def model_comparison(metrics: DataFrame) -> DataFrame:
    cols = ["model_name", "accuracy", "f1", "auc_roc", "auc_pr", "mcc", "roi_percentage"]
    return mark_best(metrics.select(*cols))


def export_record(metrics: DataFrame, by=BY, digits: int = 6) -> DataFrame:
    """The nested metric record: rounded metrics, confusion struct, ROI struct."""
    def r(c):
        return F.round(F.col(c), digits).alias(c)

    return metrics.select(
        *by,
        *[r(c) for c in ("auc_roc", "auc_pr", "accuracy", "f1", "precision", "recall",
                         "sensitivity", "specificity", "mcc")],
        F.struct("tn", "fp", "fn", "tp").alias("confusion_matrix"),
        F.struct(*[r(c) for c in ("revenue_saved", "campaign_cost", "revenue_lost",
                                  "net_benefit", "roi_percentage")]).alias("roi"),
    )
