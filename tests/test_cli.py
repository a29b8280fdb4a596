"""Tests for the command-line interface."""

import pytest

from duebook import catalog
from duebook.cli import main
from tests.support import collect_tuples


def test_list_describes_every_job(capsys):
    main(["list"])
    listed_jobs = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]
    assert listed_jobs == list(catalog.jobs())


def test_run_passes_typed_arguments_and_writes_result(spark, example_dir, tmp_path):
    job_args = ["ledgers=north,north", "as_of=2024-03-01", "width=0", "partner_ids=[1]"]
    main(
        [
            "run",
            "receivable_summary",
            example_dir,
            *job_args,
            "--parquet",
            str(tmp_path),
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/*")
    assert collect_tuples(output_df.select("intv0", "intv1")) == [(511, 512)] * 2


@pytest.mark.parametrize("setting", ["colour=red", "width", "as_of=2024-13-01"])
def test_rejects_invalid_arguments_before_running(example_dir, setting):
    with pytest.raises(SystemExit):
        main(["run", "open_items", example_dir, setting])
