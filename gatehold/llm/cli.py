"""Command-line interface for the corpus jobs: ``python -m gatehold.llm``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from gatehold.llm import jobs
from gatehold.llm.corpus import SMALL_BATCH_CONF, configured
from gatehold.runtime import session_builder
from gatehold.sources.folder import Folder
from gatehold.sources.tables import write_table

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.toxicity_scores,
        jobs.quality_verdicts,
        jobs.quality_scores,
        jobs.language_model_scores,
        jobs.exact_duplicates,
        jobs.near_duplicates,
        jobs.repeated_passages,
        jobs.source_mix,
        jobs.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name:24}{job.__doc__.splitlines()[0]}")
        return
    spark = session_builder().getOrCreate()
    # Fail fast if the output path exists, since most jobs do their work before the write starts.
    output = Folder(spark, options.output)
    if output.file_system.exists(output.path):
        parser.error(f"{options.output} exists already")
    with configured(spark, SMALL_BATCH_CONF):
        result = write_table(JOBS[options.job](spark, options.tables), options.output)
    print(f"{result.count()} rows written to {options.output}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gatehold.llm", description="Prepare a text corpus."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe the jobs")
    run = commands.add_parser("run", help="run a job and store its result as Parquet")
    run.add_argument("job", choices=JOBS)
    run.add_argument(
        "--tables", required=True, help="the folder of documents, labels and pages"
    )
    run.add_argument("--output", required=True, help="a new folder for the result")
    return parser
