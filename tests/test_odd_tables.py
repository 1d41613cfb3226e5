"""The oracle checks again on the small tables with nulls, repeated rows and
repeated keys."""

import os

import pytest

from churnwise.plans import cleaning as J
from churnwise.plans import evaluation as EV
from churnwise.plans import features as FT
from churnwise.plans import monitoring as MJ
from churnwise.plans import scoring as SJ
from tests.oracle import assert_same

CASES = [
    (J.cleaned_export, J.CLEANED_EXPORT_SQL),
    (J.coerce_total_charges, J.TOTAL_CHARGES_AS_NUMBER_SQL),
    (FT.derived_features, FT.DERIVED_FEATURES_ON_EXPORT_SQL),
    (FT.string_index, FT.LEVEL_INDEX_ON_EXPORT_SQL),
    (EV.confusion_matrix, EV.CONFUSION_MATRIX_SQL),
    (EV.classification_metrics, EV.CLASSIFICATION_METRICS_SQL),
    (EV.auc_roc, EV.AUC_ROC_SQL),
    (EV.auc_pr, EV.AUC_PR_SQL),
    (EV.threshold_sweep, EV.THRESHOLD_SWEEP_SQL),
    (MJ.accuracy_monitor, MJ.ACCURACY_MONITOR_SQL),
    (MJ.retrain_due, MJ.RETRAIN_DUE_SQL),
    (MJ.current_outcomes, MJ.CURRENT_OUTCOMES_SQL),
    (SJ.complete_profiles, SJ.COMPLETE_PROFILES_SQL),
    (SJ.latest_profile_upsert, SJ.LATEST_PROFILE_SQL),
    (SJ.latest_score_per_customer, SJ.LATEST_SCORE_PER_CUSTOMER_SQL),
    (SJ.retention_call_list, SJ.RETENTION_CALL_LIST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_duckdb(spark, data_root, job, sql):
    tables = os.path.join(data_root, "odd")
    if not os.path.isdir(tables):
        pytest.skip("no odd tables next to the scale folders")
    assert_same(job(spark, tables), tables, sql)
