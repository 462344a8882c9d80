import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq

from cdcflow.operators.envelope import rejected_records
from cdcflow.operators.index_store import STORED_SCHEMA, compact_index, current_index, sync_lag, write_batch, write_once
from cdcflow.plans.catalog import table_path
from cdcflow.plans.search import PERCOLATE_CHANGES_SQL
from cdcflow.plans.sync import CDC_SYNC_BATCH_SQL
from cdcflow.streaming import jobs, table_sync
from cdcflow.streaming.jobs import read_alerts, run_percolate_stream, run_sync_stream, run_windowed_counts
from tests.compare import assert_same_rows


def split_topic(folder: str, parts: int) -> tuple[str, list[str]]:
    """Copy the change records into ``parts`` files in file order, oldest first."""
    table = pq.read_table(table_path(folder, "change_records"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(out, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), name)
        os.utime(name, (1_000_000 + i, 1_000_000 + i))
        names.append(name)
    return out, names


def test_stream_equals_batch_across_restarts_and_replays(spark, sf001):
    _, names = split_topic(sf001, 6)
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # First run sees half the files, then the job stops.
    for n in names[:3]:
        os.link(n, os.path.join(staged, os.path.basename(n)))
    run_sync_stream(spark, staged, out, max_files_per_trigger=1)
    # A restart from the checkpoint picks up the rest; one file is delivered twice.
    for n in names[3:]:
        os.link(n, os.path.join(staged, os.path.basename(n)))
    replay = os.path.join(staged, "part-9999.parquet")
    pq.write_table(pq.read_table(names[1]), replay)
    run_sync_stream(spark, staged, out, max_files_per_trigger=2)
    assert_same_rows(current_index(spark, f"{out}/index"), CDC_SYNC_BATCH_SQL, sf001)
    # Compaction folds the batches into one without changing what is read.
    compacted = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/index"
    compact_index(spark, f"{out}/index", compacted)
    assert spark.read.parquet(compacted).count() < spark.read.parquet(f"{out}/index").count()
    assert_same_rows(current_index(spark, compacted), CDC_SYNC_BATCH_SQL, sf001)
    # A new stream on the compacted index starts at batch 0 and replaces nothing.
    before = current_index(spark, compacted).count()
    added = [("shop.public.new_table", "new-id", "c", 10**15, False, "text", 1.0, None, 2.0)]
    write_batch(spark.createDataFrame(added, STORED_SCHEMA), compacted, 0)
    assert current_index(spark, compacted).count() == before + 1
    # Every applied change has one audit row, also those of the file delivered twice.
    audit = spark.read.parquet(f"{out}/audit")
    assert audit.count() == audit.select("seq", "id", "action").distinct().count()
    lag = sync_lag(spark, out).collect()
    assert sum(r["changes"] for r in lag) == spark.read.parquet(f"{out}/audit").count()
    assert all(r["min_delay_ms"] <= r["p50_delay_ms"] <= r["max_delay_ms"] for r in lag)


def test_percolation_alerts_have_no_copies(spark, sf001):
    _, names = split_topic(sf001, 3)
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for n in names:
        os.link(n, os.path.join(staged, os.path.basename(n)))
    pq.write_table(pq.read_table(names[0]), os.path.join(staged, "part-9999.parquet"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    saved = spark.read.parquet(table_path(sf001, "saved_queries"))
    run_percolate_stream(spark, staged, saved, out, max_files_per_trigger=1)
    assert_same_rows(read_alerts(spark, out), PERCOLATE_CHANGES_SQL, sf001)


def test_streams_keep_raw_text_of_rejected_records_only(spark, sf0001, monkeypatch):
    held = []
    for module, job in ((jobs, jobs.cdc_sync_stream), (table_sync, table_sync.user_tables_sync_stream)):

        def spy(decoded):
            held.append((decoded.storageLevel.useMemory, decoded.where("reason is null and raw_value is not null").count(), decoded.count() > 0))
            return rejected_records(decoded)

        monkeypatch.setattr(module, "rejected_records", spy)
        job(spark, sf0001)
    assert held == [(True, 0, True)] * 3


def test_late_rows_are_dropped_after_the_watermark(spark):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, secs in enumerate([[10, 20, 70], [130], [30, 140], [200]]):
        stamps = [dt.datetime.fromtimestamp(s, tz=dt.timezone.utc) for s in secs]
        t = pa.table({"element": [1] * len(secs), "ts": stamps, "received_at": stamps})
        name = os.path.join(src, f"hits-{i}.parquet")
        pq.write_table(t, name)
        os.utime(name, (time.time() + i, time.time() + i))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_windowed_counts(spark, src, out, delay="0 seconds", max_files_per_trigger=1)
    rows = spark.read.parquet(f"{out}/counts").collect()
    got = sorted((int(r["window_start"].timestamp()), r["hits"]) for r in rows)
    assert got == [(0, 2), (60, 1), (120, 2)]


def test_stream_jobs_read_tables_of_one_or_many_files(spark, sf0001, scratch):
    many = f"{scratch}/many-files"
    for name in ("change_records", "hit_events", "saved_queries"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{many}/{name}.parquet")
    for job in (jobs.cdc_sync_stream, jobs.percolate_stream):
        one, three = job(spark, sf0001), job(spark, many)
        assert one.count() == three.count() > 0
        assert one.exceptAll(three.select(one.columns)).count() == 0
    assert jobs.windowed_count_stream(spark, many).count() > 0


def test_rows_are_written_once_and_a_repeated_batch_replaces_its_own(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/alerts"

    def write(batch_id, rows):
        rows = spark.createDataFrame(rows, "seq bigint, id string")
        write_once(rows, rows, out, batch_id, ["seq", "id"])

    write(0, [(1, "a"), (2_500_000, "b")])
    write(1, [(1, "a"), (1, "c"), (9_000_000, "d")])
    write(1, [(1, "a"), (1, "c"), (9_000_000, "d")])
    write(2, [])
    write(3, [(2_500_000, "b"), (9_000_000, "d")])
    stored = sorted((r["seq"], r["id"], r["batch"]) for r in spark.read.parquet(out).collect())
    assert stored == [(1, "a", 0), (1, "c", 1), (2_500_000, "b", 0), (9_000_000, "d", 1)]
