import numpy as np
import pytest

from tabloom.jobs.rooms import explanation
from tabloom.ml.learners import forest_classifier
from tabloom.sources.snapshots import read_table
from tests.support import average_precision, read_pandas_table, roc_auc

pytestmark = pytest.mark.slow


def test_shap_values_sum_to_model_output(spark, data_dir):
    shap_values = explanation.rooms_shap_values(spark, data_dir).toPandas()
    offers = shap_values.groupby("row_id").agg(
        {"shap": "sum", "feature": "nunique", "model_output": "first"}
    )
    assert (offers.feature == 13).all() and shap_values.base_value.nunique() == 1
    assert np.allclose(
        offers.shap + shap_values.base_value[0], offers.model_output, atol=1e-9, rtol=0
    )
    assert (
        roc_auc(
            read_pandas_table(data_dir, "rooms")
            .set_index("row_id")
            .unmatched[offers.index],
            offers.model_output,
        )
        >= 0.72
    )


def test_refit_on_top_ten_features_meets_average_precision_threshold(spark, data_dir):
    report = (
        explanation.rooms_importance_refit(spark, data_dir)
        .toPandas()
        .sort_values("feature_rank")
    )
    assert (
        report.importance.is_monotonic_decreasing
        and report.importance.sum() == pytest.approx(1)
    )
    assert list(report.kept) == [True] * 10 + [
        False
    ] * 3 and "hotel_target_rate" in set(report.feature[report.kept])
    assert min(report.ap_full[0], report.ap_refit[0]) > 0.65
