import os
import tempfile

from cdcflow.cli import find_job, main
from cdcflow.plans.windows import click_count_per_minute


def test_find_job():
    assert find_job("click_count_per_minute") is click_count_per_minute


def test_cli_writes_the_result(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "result")
    main(["hits_per_minute_total", sf0001, out])
    assert spark.read.parquet(out).columns == ["window_start", "window_end", "hits"]
