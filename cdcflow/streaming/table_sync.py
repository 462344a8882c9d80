"""Streams that keep an index current: partial upserts onto existing documents, and tables of the user's choice."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.operations import ROW_OPS
from cdcflow.operators.batch_store import BatchStore, writer_of
from cdcflow.operators.documents import document_fields
from cdcflow.operators.envelope import TableSpec, decode_changes, rejected_records, valid_changes
from cdcflow.operators.state import fold_changes
from cdcflow.plans.catalog import MEMBERS, PRODUCTS, load, stream_path
from cdcflow.plans.result_sql import MEMBER_CHANGES_CTE, PRODUCT_CHANGES_CTE
from cdcflow.plans.sync import narrow_decoded
from cdcflow.session import prepare, run_dir
from cdcflow.sources.records import read_changes_stream

SENT = ["is_deleted", "description", "value", "timestamp", "derived"]
UPSERT_COLUMNS = (
    "id string, seq bigint, gone boolean, had_delete boolean, "
    "is_deleted boolean, description string, value double, timestamp string, derived double, category string"
)
BEFORE_ALL_CHANGES = -(2**63)


def fold_upserts(rows: DataFrame) -> DataFrame:
    """Per id the last change, and what only the index holds unless a delete ever removed it.

    Rows can be folded in any order and grouping: a document that was in the
    index before has no ``seq``, and ``had_delete`` remembers deletes that
    arrive after later changes.
    """
    last = F.max_by(F.struct("seq", "gone", *SENT), F.coalesce("seq", F.lit(BEFORE_ALL_CHANGES)))
    folded = rows.groupBy("id").agg(last.alias("_last"), F.bool_or("had_delete").alias("had_delete"), F.max("category").alias("category"))
    kept = F.when(~F.col("had_delete"), F.col("category")).alias("category")
    return folded.select("id", "_last.seq", "_last.gone", "had_delete", *[f"_last.{c}" for c in SENT], kept)


def upsert_store(spark: SparkSession, path: str) -> BatchStore:
    return BatchStore(spark, path, UPSERT_COLUMNS, fold_upserts)


def upsert_micro_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Store the product changes of one micro-batch, one row per id, and its rejected records."""
    records = batch.where(F.col("value").isNotNull() & (F.col("topic") == PRODUCTS.topic))
    decoded = narrow_decoded(decode_changes(records, PRODUCTS).withColumnRenamed("timestamp", "timestamp_us")).persist()
    try:
        writer = writer_of(batch)
        rejected_records(decoded).write.mode("overwrite").parquet(f"{out}/rejects/writer={writer}/batch={batch_id}")
        gone = F.col("op") == F.lit("d")
        rows = valid_changes(decoded, ROW_OPS).select(
            "id", F.col("lsn").alias("seq"), gone.alias("gone"), gone.alias("had_delete"), F.lit(False).alias("is_deleted"),
            *document_fields(F.col("description"), F.col("value"), F.col("timestamp_us")), F.lit(None).cast("string").alias("category"),
        )
        upsert_store(batch.sparkSession, f"{out}/index").write(fold_upserts(rows), writer, batch_id)
    finally:
        decoded.unpersist()


def run_upsert_stream(
    spark: SparkSession, source_folder: str, index: DataFrame, out: str, checkpoint: str | None = None, max_files_per_trigger: int | None = None
) -> None:
    """Apply every product change available now to the ``index`` under ``out``, then stop.

    ``index`` holds the documents that were there before the first run; later
    runs go on with what is stored. Progress lives in ``checkpoint``, by default
    ``<out>/_checkpoint``; without it, a run starts over and the index stays right.
    """
    prepare(spark)
    base = index.select("id", F.lit(None).cast("long").alias("seq"), F.lit(False).alias("gone"), F.lit(False).alias("had_delete"), *SENT, "category")
    upsert_store(spark, f"{out}/index").start_with(base)
    run_available(read_changes_stream(spark, source_folder, [PRODUCTS.topic], None, max_files_per_trigger), lambda df, n: upsert_micro_batch(df, n, out), checkpoint or f"{out}/_checkpoint")


def run_available(source: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand everything that ``source`` holds now to ``sink``, batch by batch; ``checkpoint`` keeps the progress."""
    stream = source.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    stream.trigger(availableNow=True).start().awaitTermination()


def upserted_index(spark: SparkSession, out: str) -> DataFrame:
    """The documents of an index that ``run_upsert_stream`` keeps."""
    return upsert_store(spark, f"{out}/index").table().where(~F.col("gone")).select("id", *SENT, "category")


def index_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the stored index current from the product change stream; return it once all records are applied.

    A change overwrites the fields it sends and keeps ``category``, which only
    the index holds; a delete removes the whole document.
    """
    out = run_dir(spark, "index_upsert_stream")
    run_upsert_stream(spark, stream_path(folder, "change_records"), load(spark, folder, "index_docs"), out)
    return upserted_index(spark, out)


@dataclass(frozen=True)
class SyncSettings:
    """What a sync of the user's own tables does.

    ``tables`` names, per table, the columns of the index (the same for all)
    and the fields they come from. ``hook`` gets the creates and updates with ``source_table``,
    ``id``, ``op``, ``lsn`` and these columns, and returns any number of such rows.
    ``derived`` columns are computed from its result. Where ``is_delete`` holds,
    a change removes its row. ``stored`` is the DDL of all these columns.
    """

    tables: Mapping[TableSpec, Mapping[str, str]]
    stored: str
    hook: Callable[[DataFrame], DataFrame] = lambda changes: changes
    derived: Mapping[str, Column] = field(default_factory=dict)
    is_delete: Column | None = None

    @property
    def columns(self) -> list[str]:
        return [*next(iter(self.tables.values())), *self.derived]


def table_store(spark: SparkSession, path: str, settings: SyncSettings) -> BatchStore:
    """The index of a table sync. Deletes and truncates stay in it, so that late older changes find them."""

    def fold(rows: DataFrame) -> DataFrame:
        folded = fold_changes(rows, settings.columns, keep_deletes=True, keep_truncates=True, materialize=False)
        return folded.select("source_table", "id", "op", "lsn", *settings.columns)

    return BatchStore(spark, path, f"source_table string, id string, op string, lsn bigint, {settings.stored}", fold)


def sync_tables_micro_batch(batch: DataFrame, batch_id: int, out: str, settings: SyncSettings) -> None:
    """Store one micro-batch of changes to the user's tables, and its rejected records."""
    writer, parts, held = writer_of(batch), [], []
    names = ["source_table", "id", "op", "lsn"]
    records = batch.where(F.col("value").isNotNull())
    try:
        for spec, columns in settings.tables.items():
            decoded = narrow_decoded(decode_changes(records.where(F.col("topic") == spec.topic), spec))
            decoded = decoded.select(*dict.fromkeys(["topic", "partition", "offset", "raw_value", "reason", *names, *columns.values()])).persist()
            held.append(decoded)
            place = f"{out}/rejects/topic={spec.topic}/writer={writer}/batch={batch_id}"
            rejected_records(decoded).drop("topic").write.mode("overwrite").parquet(place)
            parts.append(valid_changes(decoded, (*ROW_OPS, "t")).select(*names, *[F.col(f).alias(c) for c, f in columns.items()]))
        changes = reduce(DataFrame.unionByName, parts)
        written = settings.hook(changes.where(F.col("op").isin("r", "c", "u"))).withColumns(dict(settings.derived))
        rule = F.col("op") == F.lit("d") if settings.is_delete is None else settings.is_delete
        rows = written.withColumn("op", F.when(rule, F.lit("d")).otherwise(F.col("op")))
        rows = rows.unionByName(changes.where(F.col("op").isin("d", "t")), allowMissingColumns=True)
        store = table_store(batch.sparkSession, f"{out}/index", settings)
        store.write(store.fold(rows), writer, batch_id)
    finally:
        for decoded in held:
            decoded.unpersist()


def run_table_sync(
    spark: SparkSession, source_folder: str, out: str, settings: SyncSettings, checkpoint: str | None = None, max_files_per_trigger: int | None = None
) -> None:
    """Sync every available change of the user's tables into the index under ``out``, then stop."""
    prepare(spark)
    source = read_changes_stream(spark, source_folder, [t.topic for t in settings.tables], None, max_files_per_trigger)
    run_available(source, lambda df, n: sync_tables_micro_batch(df, n, out, settings), checkpoint or f"{out}/_checkpoint")


def synced_tables(spark: SparkSession, out: str, settings: SyncSettings) -> DataFrame:
    """The live rows of a table sync: source_table, id and the user's columns."""
    rows = table_store(spark, f"{out}/index", settings).table()
    return rows.where(F.col("op").isin("r", "c", "u")).select("source_table", "id", *settings.columns)


def trim_label(changes: DataFrame) -> DataFrame:
    """Cut the spaces off both ends of each label."""
    return changes.withColumn("label", F.trim("label"))


def label_settings() -> SyncSettings:
    """Products by description and members by first name, under one trimmed label; rows without one are deleted."""
    return SyncSettings(
        tables={PRODUCTS: {"label": "description"}, MEMBERS: {"label": "first_name"}},
        stored="label string, label_key string",
        hook=trim_label,
        derived={"label_key": F.lower("label")},
        is_delete=F.col("label").isNull() | (F.col("label") == F.lit("")),
    )


def user_tables_sync_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sync products and members into one index of labels, as ``label_settings`` says."""
    out, settings = run_dir(spark, "user_tables_sync_stream"), label_settings()
    run_table_sync(spark, stream_path(folder, "change_records"), out, settings)
    return synced_tables(spark, out, settings)


def _labels_sql(changes: str, alias: str, label: str) -> str:
    return changes + f""", cut AS (SELECT source_table, max(lsn) AS t FROM {alias} WHERE op = 't' GROUP BY source_table),
win AS (SELECT source_table, id, lsn, op, trim({label}, ' ') AS label FROM {alias} WHERE op <> 't'
  QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY lsn DESC) = 1)
SELECT source_table, id, label, lower(label) AS label_key FROM win LEFT JOIN cut USING (source_table)
WHERE op <> 'd' AND label <> '' AND (t IS NULL OR lsn > t)"""


USER_TABLES_SYNC_SQL = f"SELECT * FROM ({_labels_sql(PRODUCT_CHANGES_CTE, 'pc', 'description')}) UNION ALL SELECT * FROM ({_labels_sql(MEMBER_CHANGES_CTE, 'mc', 'first_name')})"
