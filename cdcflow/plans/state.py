"""Current-state jobs: member table, all captured tables, upserts onto the stored index,
point-in-time state, drift between index and log, audit and version history."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.operations import ROW_OPS
from cdcflow.operators.documents import document_fields, live_documents
from cdcflow.operators.envelope import decode_changes, distinct_changes, rejected_records, valid_changes
from cdcflow.operators.index_store import BASE_BATCH, audit_rows, stored_rows, write_batch
from cdcflow.operators.sequence import with_neighbours
from cdcflow.operators.state import delete_by_id as remove_deleted
from cdcflow.operators.state import fold_changes, latest_per_key, upsert_documents
from cdcflow.plans.catalog import CAPTURED_TABLES, MEMBERS, load, table_path
from cdcflow.plans.result_sql import CURRENT_PRODUCTS_CTE, MEMBER_CHANGES_CTE, PRODUCT_CHANGES_CTE, iso
from cdcflow.plans.sync import PRODUCT_COLUMNS, decoded_products, narrow_decoded, product_changes
from cdcflow.session import prepare, run_dir
from cdcflow.sources.records import read_changes

DOC_FIELDS = ["is_deleted", "description", "value", "timestamp", "derived"]
DRIFT_FIELDS = ["description", "value", "timestamp", "derived"]


def _member_changes(spark: SparkSession, folder: str, needs_table: bool = True) -> DataFrame:
    prepare(spark)
    records = read_changes(spark, table_path(folder, "change_records"), [MEMBERS.topic])
    return decode_changes(records.where(F.col("value").isNotNull()), MEMBERS, needs_table=needs_table)


def _member_rows(folded: DataFrame) -> DataFrame:
    return folded.select(F.col("id").cast("long").alias("id"), "first_name", F.col("lsn").alias("last_lsn"))


def current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The member table now: per integer id the highest-lsn change wins, deletes removed.

    Truncates are not applied here (see :func:`apply_truncates`).
    """
    changes = valid_changes(_member_changes(spark, folder, needs_table=False))
    last = latest_per_key(changes, ["id"], "lsn", ["op", "first_name"])
    return _member_rows(last.where(F.col("op") != F.lit("d")))


CURRENT_STATE_SQL = MEMBER_CHANGES_CTE.replace("source_table IS NULL OR lsn IS NULL", "lsn IS NULL") + """
SELECT CAST(id AS BIGINT) AS id, first_name, lsn AS last_lsn FROM mc WHERE op IN ('r','c','u','d')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1 AND op <> 'd'"""


def apply_truncates(spark: SparkSession, folder: str) -> DataFrame:
    """The member table now, where a truncate voids every earlier change to the table."""
    changes = valid_changes(_member_changes(spark, folder), (*ROW_OPS, "t"))
    return _member_rows(fold_changes(changes, ["first_name"], keys=["id"]))


APPLY_TRUNCATES_SQL = MEMBER_CHANGES_CTE + """, tr AS (
  SELECT max(lsn) AS t FROM mc WHERE op = 't'
), last AS (
  SELECT * FROM mc WHERE op IN ('r','c','u','d') QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
)
SELECT CAST(id AS BIGINT) AS id, first_name, lsn AS last_lsn
FROM last, tr WHERE op <> 'd' AND (tr.t IS NULL OR lsn > tr.t)"""


def cdc_sync_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Sync every captured table into its own current-state table keyed by its id.

    Each table's state is written with its own columns; rejected records go
    to a dead-letter table. Returns (source_table, id, last_op, last_lsn)
    over all tables.
    """
    prepare(spark)
    out = run_dir(spark, "cdc_sync_all_tables")
    summary = None
    for spec in CAPTURED_TABLES:
        records = read_changes(spark, table_path(folder, "change_records"), [spec.topic])
        decoded = narrow_decoded(decode_changes(records.where(F.col("value").isNotNull()), spec))
        # Decoded once for both of this table's outputs.
        decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejected_records(decoded).write.mode("overwrite").parquet(f"{out}/rejects/{spec.name}")
            state = fold_changes(valid_changes(decoded, (*ROW_OPS, "t")), spec.field_names, materialize=False)
            state.select("source_table", "id", *spec.field_names, "op", "lsn").write.mode("overwrite").parquet(
                f"{out}/tables/{spec.name}"
            )
        finally:
            decoded.unpersist()
        part = spark.read.parquet(f"{out}/tables/{spec.name}").select(
            "source_table", "id", F.col("op").alias("last_op"), F.col("lsn").alias("last_lsn")
        )
        summary = part if summary is None else summary.unionByName(part)
    return summary


def _all_tables_sql() -> str:
    parts = []
    for cte, alias in ((PRODUCT_CHANGES_CTE, "pc"), (MEMBER_CHANGES_CTE, "mc")):
        parts.append(
            cte
            + f""", tr2 AS (SELECT source_table, max(lsn) AS t FROM {alias} WHERE op = 't' GROUP BY source_table),
last2 AS (SELECT * FROM {alias} WHERE op IN ('r','c','u','d') QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY lsn DESC) = 1)
SELECT last2.source_table, id, op AS last_op, lsn AS last_lsn FROM last2 LEFT JOIN tr2 USING (source_table)
WHERE op <> 'd' AND (tr2.t IS NULL OR lsn > tr2.t)"""
        )
    return "SELECT * FROM (" + parts[0] + ") UNION ALL SELECT * FROM (" + parts[1] + ")"


CDC_SYNC_ALL_TABLES_SQL = _all_tables_sql()


def _document_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid product changes as per-change document fields, for upserts."""
    return _document_fields(product_changes(spark, folder, with_truncates=False))


def _document_fields(changes: DataFrame) -> DataFrame:
    return changes.select(
        "id",
        "op",
        "lsn",
        F.lit(False).alias("is_deleted"),
        *document_fields(F.col("description"), F.col("value"), F.col("timestamp_us")),
    )


def cdc_sync_onto_index(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the product change log to the stored index and write the new index.

    Upserts overwrite the fields a change sends (explicit nulls included) and
    keep ``category``, which only the index holds; a delete removes the
    document, so a later create starts with ``category`` null.
    """
    out = run_dir(spark, "cdc_sync_onto_index")
    # Decoded once for both outputs: the dead-letter table and the new index.
    decoded = narrow_decoded(decoded_products(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected_records(decoded).write.mode("overwrite").parquet(f"{out}/rejects")
        index = load(spark, folder, "index_docs")
        merged = upsert_documents(index, _document_fields(valid_changes(decoded)), "id", DOC_FIELDS)
        merged.write.mode("overwrite").parquet(f"{out}/index")
    finally:
        decoded.unpersist()
    return spark.read.parquet(f"{out}/index")


def _doc_sql(alias: str) -> str:
    return f"""false AS is_deleted, {alias}.description, {alias}."value", {iso(alias + '.timestamp_us')} AS "timestamp", {alias}."value" * 2 AS derived"""


CDC_SYNC_ONTO_INDEX_SQL = PRODUCT_CHANGES_CTE + f""", last AS (
  SELECT *, bool_or(op = 'd') OVER (PARTITION BY id) AS had_delete FROM rc
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
)
SELECT i.id, i.is_deleted, i.description, i."value", i."timestamp", i.derived, i.category
FROM index_docs i LEFT JOIN last l ON i.id = l.id WHERE l.id IS NULL
UNION ALL
SELECT l.id, {_doc_sql('l')}, CASE WHEN l.had_delete THEN NULL ELSE i.category END AS category
FROM last l LEFT JOIN index_docs i ON i.id = l.id WHERE l.op <> 'd'"""


def partial_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest non-delete product changes into the stored index, keeping
    fields only the index holds; deletes are not part of this operation."""
    index = load(spark, folder, "index_docs")
    return upsert_documents(index, _document_changes(spark, folder), "id", DOC_FIELDS, apply_deletes=False)


PARTIAL_UPSERT_SQL = PRODUCT_CHANGES_CTE + f""", last AS (
  SELECT * FROM rc WHERE op <> 'd' QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
)
SELECT i.id, i.is_deleted, i.description, i."value", i."timestamp", i.derived, i.category
FROM index_docs i LEFT JOIN last l ON i.id = l.id WHERE l.id IS NULL
UNION ALL
SELECT l.id, {_doc_sql('l')}, i.category FROM last l LEFT JOIN index_docs i ON i.id = l.id"""


def delete_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Stored index documents minus those whose id's last change is a delete."""
    index = load(spark, folder, "index_docs")
    return remove_deleted(index, product_changes(spark, folder, with_truncates=False), "id")


DELETE_BY_ID_SQL = PRODUCT_CHANGES_CTE + """, last AS (
  SELECT * FROM rc QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
)
SELECT * FROM index_docs WHERE id NOT IN (SELECT id FROM last WHERE op = 'd')"""


def state_as_of(spark: SparkSession, folder: str, as_of: str = "2026-03-15T00:00:00Z") -> DataFrame:
    """The product index as it stood at ``as_of``: changes committed by then, whatever their arrival."""
    at = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    cutoff_ms = int(at.timestamp() * 1000)
    changes = product_changes(spark, folder).where(F.col("commit_ms") <= F.lit(cutoff_ms))
    return live_documents(fold_changes(changes, PRODUCT_COLUMNS, keys=["id"]))


STATE_AS_OF_SQL = CURRENT_PRODUCTS_CTE.replace(
    "rc AS (\n  SELECT * FROM pc WHERE op IN ('r','c','u','d')\n)",
    "rc AS (\n  SELECT * FROM pc WHERE op IN ('r','c','u','d') AND commit_ms <= 1773532800000\n)",
).replace(
    "SELECT max(lsn) AS truncated_at FROM pc WHERE op = 't'",
    "SELECT max(lsn) AS truncated_at FROM pc WHERE op = 't' AND commit_ms <= 1773532800000",
) + "\nSELECT * FROM cur"


def index_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids where the stored index and the log's state disagree: missing, extra or stale."""
    state = fold_changes(product_changes(spark, folder), PRODUCT_COLUMNS, keys=["id"], keep_deletes=True)
    fields = document_fields(F.col("description"), F.col("value"), F.col("timestamp_us"))
    implied = state.select(
        "id",
        (F.col("op") == F.lit("d")).alias("_deleted"),
        *[c.alias("_log_" + n) for c, n in zip(fields, DRIFT_FIELDS, strict=True)],
    )
    index = load(spark, folder, "index_docs").select("id", "description", "value", "timestamp", "derived", F.lit(True).alias("_stored"))
    both = implied.join(index, "id", "full_outer").where(F.col("_deleted").isNotNull())
    same = F.lit(True)
    for c in DRIFT_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col("_log_" + c))
    status = (
        F.when(~F.col("_deleted") & F.col("_stored").isNull(), F.lit("missing"))
        .when(F.col("_deleted") & F.col("_stored").isNotNull(), F.lit("extra"))
        .when(~F.col("_deleted") & F.col("_stored").isNotNull() & ~same, F.lit("stale"))
    )
    return both.select("id", status.alias("status")).where(F.col("status").isNotNull())


INDEX_DRIFT_REPORT_SQL = PRODUCT_CHANGES_CTE + f""", last AS (
  SELECT * FROM rc QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
), lg AS (
  SELECT id, op = 'd' AS deleted, description, "value", {iso('timestamp_us')} AS "timestamp", "value" * 2 AS derived FROM last
)
SELECT lg.id, CASE
    WHEN NOT lg.deleted AND i.id IS NULL THEN 'missing'
    WHEN lg.deleted AND i.id IS NOT NULL THEN 'extra'
    WHEN NOT lg.deleted AND i.id IS NOT NULL AND (lg.description IS DISTINCT FROM i.description
      OR lg."value" IS DISTINCT FROM i."value" OR lg."timestamp" IS DISTINCT FROM i."timestamp"
      OR lg.derived IS DISTINCT FROM i.derived) THEN 'stale' END AS status
FROM lg LEFT JOIN index_docs i ON lg.id = i.id
WHERE status IS NOT NULL"""


def write_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of a product sync, written next to the committed index batch.

    One row per distinct valid change: ``index`` for upserts, ``delete`` for deletes.
    """
    out = run_dir(spark, "write_audit")
    changes = product_changes(spark, folder)
    folded = fold_changes(changes, ["source_table", *PRODUCT_COLUMNS], keys=["id"], keep_deletes=True, keep_truncates=True)
    write_batch(stored_rows(folded), f"{out}/index", BASE_BATCH)
    audit_rows(changes).write.mode("overwrite").parquet(f"{out}/audit/batch=0")
    return spark.read.parquet(f"{out}/audit").select("seq", "id", "action")


WRITE_AUDIT_SQL = PRODUCT_CHANGES_CTE + """
SELECT lsn AS seq, id, CASE WHEN op = 'd' THEN 'delete' ELSE 'index' END AS action FROM rc"""


def key_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every product row with its validity interval by commit time.

    Each r/c/u change opens a version that ends at the id's next change of any
    kind. The next change is found with a range-partitioned neighbour search,
    so a hot id's history is spread over many tasks. The history is written
    to a table and returned from it.
    """
    changes = distinct_changes(
        product_changes(spark, folder, with_truncates=False),
        ["id", "op", "description", "value", "timestamp_us", "commit_ms"],
    )
    linked = with_neighbours(changes, ["id"], "lsn", ["commit_ms"])
    valid_to = F.when(F.col("next_lsn").isNotNull(), F.timestamp_millis("next_commit_ms"))
    history = linked.where(F.col("op") != F.lit("d")).select(
        "id",
        F.col("lsn").alias("seq"),
        "op",
        "description",
        "value",
        "timestamp_us",
        F.timestamp_millis("commit_ms").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
    out = run_dir(spark, "key_history") + "/history"
    history.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


KEY_HISTORY_SQL = PRODUCT_CHANGES_CTE + """, linked AS (
  SELECT *, lead(lsn) OVER w AS next_lsn, lead(commit_ms) OVER w AS next_commit_ms
  FROM rc WINDOW w AS (PARTITION BY id ORDER BY lsn)
)
SELECT id, lsn AS seq, op, description, "value", timestamp_us,
  make_timestamp(commit_ms * 1000) AT TIME ZONE 'UTC' AS valid_from,
  CASE WHEN next_lsn IS NOT NULL THEN make_timestamp(next_commit_ms * 1000) AT TIME ZONE 'UTC' END AS valid_to,
  valid_to IS NULL AS is_current
FROM linked WHERE op <> 'd'"""


CHURN_FIELDS = ["description", "value", "timestamp_us"]


def field_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Per product field, how often updates really change it.

    Each distinct valid update (op ``u``) whose previous change of the same id
    (by lsn) is a snapshot read, create or update is compared with that
    previous image. One row per field: ``updates`` compared and ``changed``,
    those where the field differs (null equals null). The previous change
    comes from the range-partitioned neighbour search, so a hot id is spread
    over many tasks; the counts are one partial aggregate.
    """
    changes = distinct_changes(product_changes(spark, folder, with_truncates=False), ["id", "op", *CHURN_FIELDS])
    linked = with_neighbours(changes, ["id"], "lsn", ["op", *CHURN_FIELDS])
    compared = linked.where((F.col("op") == F.lit("u")) & F.col("prev_op").isin("r", "c", "u"))
    counts = compared.agg(
        F.count(F.lit(1)).alias("updates"),
        *[F.count_if(~F.col(f).eqNullSafe(F.col("prev_" + f))).alias("changed_" + f) for f in CHURN_FIELDS],
    )
    rows = ", ".join(f"'{f}', changed_{f}" for f in CHURN_FIELDS)
    return counts.selectExpr(f"stack({len(CHURN_FIELDS)}, {rows}) AS (field, changed)", "updates").select(
        "field", "updates", "changed"
    )


FIELD_CHURN_SQL = PRODUCT_CHANGES_CTE + """, linked AS (
  SELECT *, lag(op) OVER w AS prev_op, lag(description) OVER w AS prev_description,
         lag("value") OVER w AS prev_value, lag(timestamp_us) OVER w AS prev_timestamp_us
  FROM rc WINDOW w AS (PARTITION BY id ORDER BY lsn)
), compared AS (
  SELECT * FROM linked WHERE op = 'u' AND prev_op IN ('r','c','u')
)
SELECT 'description' AS field, count(*) AS updates, count(*) FILTER (WHERE description IS DISTINCT FROM prev_description) AS changed FROM compared
UNION ALL
SELECT 'value', count(*), count(*) FILTER (WHERE "value" IS DISTINCT FROM prev_value) FROM compared
UNION ALL
SELECT 'timestamp_us', count(*), count(*) FILTER (WHERE timestamp_us IS DISTINCT FROM prev_timestamp_us) FROM compared"""


def id_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Per product id: first and last commit time, distinct valid changes, deletes,
    and whether the id is live now (its last change is not a delete).

    One aggregate keyed by id whose buffers are all fixed-width, so it runs
    as a hash aggregate and a hot id is combined map-side. Truncates are not
    applied (the product topic carries none).
    """
    changes = distinct_changes(product_changes(spark, folder, with_truncates=False), ["id", "op", "commit_ms"])
    return changes.groupBy("id").agg(
        F.timestamp_millis(F.min("commit_ms")).alias("first_commit"),
        F.timestamp_millis(F.max("commit_ms")).alias("last_commit"),
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("op") == F.lit("d")).alias("deletes"),
        (~F.max_by(F.col("op") == F.lit("d"), F.col("lsn"))).alias("live"),
    )


ID_LIFECYCLE_SQL = PRODUCT_CHANGES_CTE + """
SELECT id, make_timestamp(min(commit_ms) * 1000) AT TIME ZONE 'UTC' AS first_commit,
  make_timestamp(max(commit_ms) * 1000) AT TIME ZONE 'UTC' AS last_commit,
  count(*) AS changes, count(*) FILTER (WHERE op = 'd') AS deletes, NOT arg_max(op = 'd', lsn) AS live
FROM rc GROUP BY id"""
