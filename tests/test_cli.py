import pytest

from rowlog.cli import discover_jobs, main
from tests.helpers import logged, read_table_rows


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in discover_jobs())


def test_job_writes_log_to_output_dir(spark, sample_dir, log_dir, capsys):
    main(["log_purchases", sample_dir, "--output-dir", log_dir])
    purchases = [
        row
        for row in read_table_rows(sample_dir, "events")
        if row["event_type"] == "purchase"
    ]
    assert len(logged(spark, log_dir)) == len(purchases)
    assert "purchases-toString: +I[" in capsys.readouterr().out


def test_job_parameters_are_exposed_as_flags(spark, sample_dir, tmp_path):
    result_dir = str(tmp_path / "result")
    main(
        [
            "filtered_view_changelog",
            sample_dir,
            "--below",
            "3",
            "--result-dir",
            result_dir,
        ]
    )
    assert spark.read.parquet(result_dir).agg({"qty": "max"}).first()[0] == 2
