import numpy as np
import pytest

from tabloom.jobs.staff import churn, satisfaction
from tabloom.jobs.staff.cleaning import clean_staff_files
from tabloom.jobs.staff.experiments import BASELINE, get_test_features
from tabloom.jobs.staff.records import FEATURES, load_staff
from tabloom.ml.steps import load_pipeline
from tabloom.sources.snapshots import read_table
from tests.support import assert_same_rows, read_pandas_table, roc_auc


def labels(data_dir: str, dataset: str, label_col: str):
    return read_pandas_table(data_dir, "employees").query("dataset == @dataset")[
        ["id", label_col]
    ]


def test_cleans_staff_files_from_either_directory(spark, tmp_path, out_dir):
    # These employee records are synthetic.
    def make_csv_line(employee_id: int, salary: int, dept: str = "retail") -> str:
        return f"{employee_id},{dept},sinior,low,3,no,no,4,{salary}"

    header = ",".join(["id", *FEATURES])
    employees = [
        *(make_csv_line(n, n) for n in (1, 2, 3, 4, 4, 100)),
        make_csv_line(5, 2, dept=" "),
    ]
    files = {
        "first/train_satisfaction": [
            f"{header},job_satisfaction_rate",
            *(f"{employee},0.5" for employee in employees),
        ],
        "first/train_quit": [
            f"{header},quit",
            f"{employees[0]},yes",
            f"{employees[1]},",
        ],
        "first/test_features": [header, *employees],
        "second/test_satisfaction": [
            "job_satisfaction_rate,id",
            "0.1,4",
            "0.2,4",
            "NaN,1",
            "0.3,77",
        ],
        "second/test_quit": ["id,quit", "100,no"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))

    cleaned_df = clean_staff_files(
        spark, f"{tmp_path}/first", f"{tmp_path}/second", out_dir
    )
    expected_ids = {
        "train_satisfaction": [1, 2, 3, 4],
        "train_quit": [1],
        "test_satisfaction": [4, 4],
        "test_quit": [100],
    }
    expected_rows = [
        (name, employee_id, "senior")
        for name, ids in expected_ids.items()
        for employee_id in ids
    ]
    assert_same_rows(cleaned_df.select("dataset", "id", "job_level"), expected_rows)
    row_counts = {
        row.dataset: row[1:]
        for row in read_table(spark, f"{out_dir}/removed_rows").collect()
    }
    assert (row_counts["train_satisfaction"], row_counts["test_satisfaction"]) == (
        (7, 1, 1, 1, 4),
        (5, 1, 2, 0, 2),
    )
    assert ("train_satisfaction", "salary", -1, 7) in read_table(
        spark, f"{out_dir}/outlier_bounds"
    ).collect()

    (tmp_path / "second/test_quit.csv").write_text("id\n1")
    with pytest.raises(ValueError, match="quit"):
        clean_staff_files(spark, f"{tmp_path}/first", f"{tmp_path}/second", out_dir)


@pytest.mark.slow
def test_satisfaction_model_meets_smape_threshold_on_test_set(spark, data_dir, out_dir):
    scores = satisfaction.hr_satisfaction_model(spark, data_dir, out_dir)
    labelled = scores.toPandas().merge(
        labels(data_dir, "test_satisfaction", "job_satisfaction_rate")
    )
    y_true = labelled.job_satisfaction_rate
    y_pred = labelled.predicted_rate
    smape = (200 * abs(y_true - y_pred) / (abs(y_true) + abs(y_pred))).mean()
    assert smape <= 15
    reported = (
        read_table(spark, f"{out_dir}/errors")
        .where("is_best and split_name = 'test'")
        .first()
    )
    assert reported.smape == pytest.approx(smape)

    rescored_df = load_pipeline(spark, f"{out_dir}/model").transform(
        get_test_features(load_staff(spark, data_dir))
    )
    assert_same_rows(
        rescored_df.select("id", "predicted_rate"), scores.drop("model_family")
    )
    best_model_df = (
        read_table(spark, f"{out_dir}/errors")
        .where("is_best")
        .select("model", "split_name")
    )
    assert_same_rows(
        best_model_df,
        [(scores.first().model_family, split) for split in ("train", "test")],
    )
    assert read_table(spark, f"{out_dir}/candidates").count() == len(
        satisfaction.SATISFACTION_GRID
    )
    assert not read_table(spark, f"{out_dir}/shared_ids").isEmpty()


@pytest.mark.slow
def test_churn_model_meets_auc_threshold_on_test_set(spark, data_dir, out_dir):
    scores = churn.hr_churn_model(spark, data_dir, out_dir)
    labelled = scores.toPandas().merge(
        labels(data_dir, "test_quit", "quit").query("quit in ('yes', 'no')")
    )
    reported = (
        read_table(spark, f"{out_dir}/roc_auc")
        .where("is_best and split_name = 'test'")
        .first()
    )
    assert reported.roc_auc == pytest.approx(
        roc_auc(labelled.quit == "yes", labelled.probability)
    )
    assert reported.roc_auc >= 0.91
    assert (labelled.prediction == (labelled.probability >= labelled.threshold)).all()

    sweep = (
        read_table(spark, f"{out_dir}/thresholds").toPandas().sort_values("threshold")
    )
    assert labelled.threshold[0] == sweep.threshold[sweep.f1.idxmax()]
    rescored_df = load_pipeline(spark, f"{out_dir}/model").transform(
        get_test_features(load_staff(spark, data_dir))
    )
    assert_same_rows(rescored_df.drop(*FEATURES), scores.drop("threshold"))


@pytest.mark.slow
def test_grid_search_evaluates_custom_grid_against_baseline(spark, data_dir):
    rows = churn.hr_churn_grid_search(
        spark, data_dir, [BASELINE, churn.COMPARISON_GRID[0]]
    ).collect()
    baseline, tree = sorted(rows)
    assert baseline == ("baseline", 0, "none", 0.5, 0.5, 0.5, False)
    assert tree[:3] == ("tree", 4, "gini") and tree.is_best
    assert min(tree.cv_auc, tree.train_auc, tree.test_auc) > 0.8


@pytest.mark.exhaustive
def test_grid_search_compares_knn_with_trees(spark, data_dir):
    rows = churn.hr_churn_grid_search(
        spark, data_dir, [churn.NEIGHBOUR_GRID[0], churn.COMPARISON_GRID[0]]
    ).collect()
    knn, tree = sorted(rows)
    assert knn.model_family == "neighbours" and min(knn.cv_auc, knn.test_auc) > 0.8
    assert knn.is_best == (knn.cv_auc >= tree.cv_auc)


@pytest.mark.slow
def test_best_default_classifier_meets_auc_threshold_on_test_set(spark, data_dir):
    report = churn.hr_churn_grid_search(spark, data_dir).toPandas()
    assert (
        len(report.drop_duplicates(["model_family", "max_depth", "criterion"]))
        == len(report)
        == 9
    )
    assert list(report.index[report.is_best]) == [report.cv_auc.idxmax()]
    assert (
        report.test_auc[report.is_best].item() >= 0.91
        and (report.cv_auc[report.max_depth > 0] > 0.75).all()
    )


@pytest.mark.slow
def test_every_training_employee_is_scored_out_of_fold(spark, data_dir):
    scores = churn.hr_out_of_fold_scores(spark, data_dir).toPandas()
    train = (
        read_pandas_table(data_dir, "employees")
        .query("dataset == 'train_quit' and quit in ('yes', 'no')")
        .drop_duplicates()
    )
    assert sorted(scores.id) == sorted(train.id)
    assert all(
        np.ptp(group.fold.value_counts()) <= 1 for _, group in scores.groupby("quit")
    )
    assert roc_auc(scores.quit == "yes", scores.probability) >= 0.88


@pytest.mark.slow
def test_knn_tuning_evaluates_every_setting_on_holdout_set(spark, data_dir):
    report = (
        churn.hr_knn_tuning(spark, data_dir, ks=[1, 14])
        .toPandas()
        .sort_values("setting_rank")
    )
    assert len(report.drop_duplicates(["k", "metric", "voting"])) == len(report) == 8
    assert report.roc_auc.is_monotonic_decreasing and report.roc_auc.max() > 0.75
    assert list(report.k) == [14] * 4 + [1] * 4
