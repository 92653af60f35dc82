"""Test the command-line interface."""

import re
from pathlib import Path

from stayrisk.cli import discover_jobs, main
from stayrisk.sources.job_folder import JobFolder


def test_runs_job_with_cli_flags(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    result_path = str(tmp_path / "result")
    main(
        [
            "prepare_compact",
            odd_dir,
            "--output-dir",
            output_dir,
            "--group-inpatient",
            "--result",
            result_path,
        ]
    )
    assert {
        row.number_inpatient for row in spark.read.parquet(result_path).collect()
    } == {"0", "1"}
    assert (
        "number_inpatient"
        in JobFolder(spark, output_dir).read_report("column_roles")["categorical"]
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert set(discover_jobs()) <= set(re.findall(r"`(\w+)`", readme))
