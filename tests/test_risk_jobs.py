"""All patient records in these tests are synthetic."""

import json
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabloom.jobs.risk import scoring, training
from tabloom.jobs.risk.records import HEADERS, LABEL, load_patients, parse_features
from tabloom.ml.steps import load_pipeline
from tabloom.plans.concurrency import run_concurrently
from tabloom.sources.snapshots import get_latest_folder, read_table
from tabloom.streaming.risk import stream_risk_scoring
from tests.brute_force.files import validate_json_uploads
from tests.support import assert_same_rows, read_pandas_table, roc_auc

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    """Return the model output directory and the loss curve, both from the full training schedule."""
    output_dir = str(tmp_path_factory.mktemp("risk-model"))
    return run_concurrently(
        spark,
        lambda: training.get_or_train_default_model(
            spark, data_dir, output_dir
        ).removesuffix("/model"),
        lambda: training.risk_loss_curve(spark, data_dir)
        .toPandas()
        .set_index("round_no"),
    )


@pytest.fixture(scope="module")
def model_path(trained) -> str:
    return f"{trained[0]}/model"


def test_model_generalises_and_scores_match_after_reload(spark, data_dir, trained):
    out_dir, _ = trained
    scores_df = read_table(spark, f"{out_dir}/scores")
    scores = scores_df.toPandas()
    for _, group in scores.groupby(LABEL):
        assert np.allclose(
            group.split_name.value_counts().sort_index(),
            np.array([0.2, 0.6, 0.2]) * len(group),
            atol=1,
        )
    test_scores = scores[scores.split_name == "test"]
    assert roc_auc(test_scores[LABEL], test_scores.probability) >= 0.66
    assert (scores.prediction == (scores.probability >= 0.48)).all()

    rescored_df = load_pipeline(spark, f"{out_dir}/model").transform(
        load_patients(spark, data_dir)
    )
    matched_df = rescored_df.join(scores_df, "row_id", "semi").select(
        "row_id", "probability"
    )
    assert_same_rows(matched_df, scores_df.select("row_id", "probability"))
    metrics = read_table(spark, f"{out_dir}/test_quality").first()
    assert metrics.cut_recall == pytest.approx(
        test_scores.prediction[test_scores[LABEL] == 1].mean()
    )
    assert read_table(
        spark, f"{out_dir}/importances"
    ).toPandas().importance.sum() == pytest.approx(1)


def test_loss_decreases_gradually_until_early_stopping(trained):
    _, curve = trained
    assert list(curve.index) == list(
        range(1, min(curve.validation_loss.idxmin() + 30, 500) + 1)
    )
    assert 0.68 < curve.train_loss[1] < np.log(2)
    assert curve.train_loss.diff().dropna().between(-0.002, 0, "neither").all()
    assert list(curve.index[curve.is_best]) == [curve.validation_loss.idxmin()]
    assert curve.validation_loss.min() < 0.68


def test_writes_outputs_for_accepted_files_with_no_scored_records(
    spark, table, out_dir, model_path
):
    header = "Age,BMI,Diabetes,Systolic blood pressure,Diastolic blood pressure\n"
    files = [
        ("bare.csv", header.encode()),
        ("rejected.csv", f"{header}old,1,1,1,1".encode()),
    ]
    scoring.score_csv_uploads(
        table("file_path string, file_bytes binary", files), model_path, out_dir
    )
    assert_same_rows(
        read_table(spark, f"{out_dir}/risk_counts"),
        [("bare.csv", 0, 0, 0), ("rejected.csv", 0, 0, 1)],
    )
    assert [
        path.read_text() for path in Path(out_dir, "predictions_csv").glob("*/*.csv")
    ] == ["id,prediction\n"] * 2
    lines = [
        line
        for path in Path(out_dir, "predictions_json").glob("*/*.json")
        for line in path.read_text().split()
    ]
    expected = [{"file_path": name, "predictions": {}, "total": 0} for name, _ in files]
    assert [*map(json.loads, sorted(lines))] == expected


def test_json_with_trailing_text_or_unparseable_values_is_not_scored(
    table, out_dir, model_path
):
    expected_statuses = {
        '{"Age":1},null] junk': "malformed",
        '{"Age":1},{"_seal":"0"}] junk': "malformed",
        '{"Age":{"a":1,"a":2}}': "rejected",
        '{"Gender":[{"a":1,"a":2}],"Age":1}': "rejected",
        '{"other":{"a":1,"a":2},"Age":1e-3}': "scored",
    }
    requests = table(
        "file_path string, file_bytes binary",
        [(text, text.encode()) for text in expected_statuses],
    )
    responses = scoring.score_json_requests(requests, model_path, out_dir)
    assert dict(responses.select("file_path", "status").collect()) == expected_statuses


def test_returns_one_response_per_json_request(spark, data_dir, out_dir, model_path):
    result = scoring.risk_score_json_requests(spark, data_dir, out_dir, model_path)
    assert_same_rows(
        result.select("file_path", "status"), validate_json_uploads(data_dir)
    )
    responses = result.select("status", "prediction", "risk_level").distinct()
    expected = [("scored", 1, "Высокий риск"), ("scored", 0, "Низкий риск")]
    assert_same_rows(
        responses, [*expected, ("rejected", None, None), ("malformed", None, None)]
    )


def test_csv_and_json_inputs_produce_same_score(
    spark, table, tmp_path, out_dir, model_path
):
    patient = {header: 0.25 for header in HEADERS.values()} | {
        "Gender": "Female",
        "Age": "0,9",
        "Income": None,
    }
    fields = [f'"{value or ""}"' for value in reversed(patient.values())]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/one.csv").write_text(
        ",".join(reversed(patient)) + "\n" + ",".join(fields)
    )
    csv_row = scoring.score_csv_folder(
        spark, f"{tmp_path}/in", model_path, out_dir
    ).first()
    request = table(
        "file_path string, file_bytes binary",
        [("one.json", json.dumps(patient, indent=2).encode())],
    )
    assert csv_row[:4] == ("one.csv", 0, 0, "scored")
    assert (
        scoring.score_json_requests(request, model_path, out_dir).first().probability
        == csv_row.probability
    )
    with pytest.raises(FileNotFoundError):
        scoring.score_json_requests(request, f"{tmp_path}/no-model", out_dir)


def test_resumed_stream_matches_batch_scoring(
    spark, data_dir, tmp_path, out_dir, model_path
):
    patients = pq.read_table(f"{data_dir}/patients.parquet")
    source_dir = Path(tmp_path, "patients.parquet")
    source_dir.mkdir()
    for i, chunk in enumerate((patients[:1000], patients[1000:])):
        pq.write_table(chunk, source_dir / f"{i}.parquet")
        streamed_df = stream_risk_scoring(spark, str(tmp_path), out_dir, model_path)

    batch_df = scoring.score_records(
        parse_features(load_patients(spark, data_dir)), load_pipeline(spark, model_path)
    )
    assert_same_rows(streamed_df, batch_df.select(streamed_df.columns))
    assert read_table(spark, f"{out_dir}/progress").toPandas().input_rows.sum() == len(
        patients
    )
    labelled = streamed_df.toPandas().merge(
        read_pandas_table(data_dir, "patients").query(f"{LABEL} in (0, 1)"), on="row_id"
    )
    labelled = labelled[labelled.status == "scored"]
    assert roc_auc(labelled[LABEL], labelled.probability) >= 0.66
