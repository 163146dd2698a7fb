import pytest

from tabloom.__main__ import build_parser, main
from tabloom.jobs import get_all_jobs
from tabloom.sources.snapshots import read_table


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in get_all_jobs())


def test_parser_rejects_missing_required_path():
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["score_csv_folder", "--input-dir", "in", "--out-dir", "out"]
        )


def test_job_runs_with_options_and_saves_result(spark, data_dir, out_dir):
    main(
        [
            "patients_anova_selection",
            "--data-dir",
            data_dir,
            "--k",
            "3",
            "--save",
            out_dir,
        ]
    )
    assert read_table(spark, out_dir).filter("selected").count() == 3
