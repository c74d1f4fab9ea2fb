"""Tests for the corpus jobs CLI, run in the shared test Spark session."""

import pytest

from gatehold.llm.cli import JOBS, main
from tests.llm.corpora import read_rows


def test_list_describes_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys()


def test_run_writes_output_and_refuses_to_overwrite(spark, small_dir, tmp_path):
    command = [
        "run",
        "page_texts",
        "--tables",
        small_dir,
        "--output",
        f"{tmp_path}/texts",
    ]
    main(command)
    with pytest.raises(SystemExit):
        main(command)
    assert spark.read.parquet(f"{tmp_path}/texts").count() == len(
        read_rows(small_dir, "pages")
    )
