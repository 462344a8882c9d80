"""Change topics as a consumer sees them: key, value, topic, partition, offset.

A topic is stored as Parquet (or JSON) files with the columns of a Kafka
record. The same reader shape serves batch (``spark.read``) and streaming
(``spark.readStream``); with the ``kafka`` format on the classpath,
:func:`read_kafka` gives the same columns straight from a broker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = (
    "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
)
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset"]


def _only_topics(df: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    return df if topics is None else df.where(F.col("topic").isin(list(topics)))


def read_changes(
    spark: SparkSession, path: str, topics: Sequence[str] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read topic records from the earliest one, with a declared schema.

    Nothing is parsed; ``partition`` and ``offset`` are kept because they
    identify a record (replayed copies share them). ``fmt`` is ``parquet``
    (the topic filter is pushed into the scan) or ``json`` (one record per
    line, the same columns).
    """
    df = spark.read.schema(RECORD_SCHEMA).format(fmt).load(path)
    return _only_topics(df, topics)


def read_changes_stream(
    spark: SparkSession,
    folder: str,
    topics: Sequence[str] | None = None,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read topic record files (``parquet`` or ``json`` lines) in ``folder`` as a
    stream, oldest file first."""
    reader = spark.readStream.schema(RECORD_SCHEMA).format(fmt).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _only_topics(reader.load(folder), topics)


def read_kafka(
    spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], stream: bool = True
) -> DataFrame:
    """Read topics from Kafka from the earliest offset, as the same record columns.

    Needs the ``spark-sql-kafka`` package on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    df = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .load()
    )
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Discard records whose value is null; a tombstone deletes nothing.

    An empty-string value is not null and stays.
    """
    return records.where(F.col("value").isNotNull())


def dedupe_records(records: DataFrame) -> DataFrame:
    """Keep one copy of each topic position (topic, partition, offset).

    A connector restart re-delivers records as exact copies, so the distinct
    rows are one per position. Grouping on whole rows (which include the
    position) spreads the shuffle evenly whatever the record keys are, and
    plans as a hash aggregate with no buffers.
    """
    return records.distinct()


def in_list(column: Column, allowed: Sequence[str] | None) -> Column:
    """True when ``column`` is in ``allowed``; an unset list admits everything."""
    return F.lit(True) if allowed is None else column.isin(list(allowed))


def write_topic_folder(records: DataFrame, topics_folder: str, topic: str) -> str:
    """Write topic records to a new folder ``<topics_folder>/<topic>``.

    Rows keep their partition order. An existing folder is never replaced.
    """
    path = f"{topics_folder.rstrip('/')}/{topic}"
    records.write.mode("errorifexists").parquet(path)
    return path


def write_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Send topic records (``topic``, ``key``, ``value``; null value = tombstone) to Kafka.

    Records of one key keep their order because Kafka assigns a partition by
    key and the writer sends each Spark partition's rows in order. Needs the
    ``spark-sql-kafka`` package on the classpath.
    """
    (
        records.select("topic", "key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )
