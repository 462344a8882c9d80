import tempfile

from cdcflow.sources.jdbc import read_table, snapshot_table
from cdcflow.sources.records import dedupe_records, read_changes


def test_partitioned_jdbc_snapshot(spark):
    # An in-memory embedded database, private to this process.
    url = "jdbc:derby:memory:shop;create=true"
    rows = [(i, f"Product {i}", i * 1.5) for i in range(1, 101)]
    spark.createDataFrame(rows, "ID int, DESCRIPTION string, VAL double").write.jdbc(url, "PRODUCTS", mode="overwrite")
    df = read_table(spark, url, "PRODUCTS", partition_column="ID", lower_bound=1, upper_bound=100, num_partitions=4)
    assert df.rdd.getNumPartitions() == 4
    snap = snapshot_table(spark, url, "PRODUCTS", "ID", ["DESCRIPTION", "VAL"], table_name="products",
                          partition_column="ID", lower_bound=1, upper_bound=100, num_partitions=4)
    got = sorted((r["op"], r["source_table"], r["ID"], r["DESCRIPTION"], r["VAL"]) for r in snap.collect())
    assert got == [("r", "products", i, d, v) for i, d, v in rows]


def test_replayed_records_collapse(spark):
    schema = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
    rows = [("k", "v1", "t", 0, 1, None), ("k", "v1", "t", 0, 1, None), ("k", None, "t", 0, 2, None)]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/records"
    spark.createDataFrame(rows, schema).write.parquet(path)
    out = dedupe_records(read_changes(spark, path))
    assert sorted(r["offset"] for r in out.collect()) == [1, 2]


def test_json_lines_topic_reads_like_parquet(spark):
    import json
    import os

    from pyspark.sql import functions as F

    from cdcflow.sources.records import read_changes_stream

    # Made-up topic records for the test.
    rows = [
        {"key": '{"id":"a"}', "value": '{"payload":{"op":"c"}}', "topic": "t", "partition": 0, "offset": 7,
         "timestamp": "2026-03-01T00:00:00.000Z"},
        {"key": '{"id":"a"}', "value": None, "topic": "t", "partition": 0, "offset": 8,
         "timestamp": "2026-03-01T00:00:01.000Z"},
    ]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        f.write("\n".join(json.dumps(r) for r in rows))
    batch = read_changes(spark, folder, fmt="json")
    assert [(r["offset"], r["value"]) for r in batch.orderBy("offset").collect()] == [(7, rows[0]["value"]), (8, None)]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = read_changes_stream(spark, folder, fmt="json")
    q = stream.writeStream.format("parquet").option("path", out + "/rows").option(
        "checkpointLocation", out + "/ck"
    ).trigger(availableNow=True).start()
    q.awaitTermination()
    streamed = spark.read.parquet(out + "/rows").select(F.col("offset"), "value").orderBy("offset").collect()
    assert [tuple(r) for r in streamed] == [(7, rows[0]["value"]), (8, None)]
