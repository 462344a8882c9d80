"""Run a job from the command line and write its result as Parquet.

    spark-submit --py-files cdcflow.zip cdcflow/cli.py cdc_sync_batch /data/shop /out/index

or ``python -m cdcflow JOB FOLDER OUTPUT``. The session comes from
``spark-submit`` (or a local default); the output folder must not exist.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cdcflow.plans import capture, changes, history, monitoring, redrive, search, state, sync, windows
from cdcflow.streaming import category_totals, shared_index, table_sync, term_table
from cdcflow.streaming import jobs as streams

JOB_MODULES = (
    sync, state, changes, search, windows, capture, monitoring, history, redrive, streams, table_sync, term_table, category_totals, shared_index
)


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function called ``name`` in the plans and streaming modules."""
    aliases = {"analyze_text": "analyze_text_job"}
    target = aliases.get(name, name)
    for module in JOB_MODULES:
        fn = getattr(module, target, None)
        if callable(fn) and not target.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cdcflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. cdc_sync_batch, term_search, key_history")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="new folder for the job's result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cdcflow-{args.job}").getOrCreate()
    find_job(args.job)(spark, args.folder).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
