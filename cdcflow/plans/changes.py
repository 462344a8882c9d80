"""Record-level jobs on the change topics: read, decode, normalise, reject.

Each job takes ``(spark, folder)``. Record jobs never shuffle unless they
remove replayed copies; those that do key the shuffle on the topic position
or on the change's log position, which are spread evenly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.operations import ROW_OPS, operation_name as op_label
from cdcflow.functions.text import analyze_text
from cdcflow.functions.time import micros_to_iso as iso_text
from cdcflow.operators import documents as docs
from cdcflow.operators.envelope import (
    Field,
    TableSpec,
    decode_changes,
    distinct_changes,
    id_text,
    parse_envelopes,
    read_leaf,
    rejected_records,
    valid_changes,
)
from cdcflow.operators.state import latest_per_key
from cdcflow.plans.catalog import ALL_TOPICS, CAPTURED_TABLES, MEMBERS_TOPIC, PRODUCTS_TOPIC, table_path
from cdcflow.plans.result_sql import (
    INT_KINDS,
    NUM_KINDS,
    PRODUCT_CHANGES_CTE,
    decoded_changes_cte,
    iso,
)
from cdcflow.plans.sync import current_products, decoded_products, narrow_decoded
from cdcflow.session import prepare, run_dir
from cdcflow.sources import records as rec

RECORD_OUT = ["key", "value", "topic", "partition", "offset"]
CHANGE_COLUMNS = ["op", "id", "description", "value", "timestamp_us"]


def _records(spark: SparkSession, folder: str, topics: Sequence[str] | None = None) -> DataFrame:
    prepare(spark)
    return rec.read_changes(spark, table_path(folder, "change_records"), topics)


def read_changes(spark: SparkSession, folder: str, topics: Sequence[str] = ALL_TOPICS) -> DataFrame:
    """Every record of the listed topics, unparsed, replayed copies and tombstones included."""
    return _records(spark, folder, topics).select(*RECORD_OUT)


READ_CHANGES_SQL = """SELECT "key", "value", topic, "partition", "offset" FROM change_records
WHERE topic IN ('shopsrv.public.products', 'shopsrv.inventory.members', 'shopsrv.message')"""


def drop_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose value is not null; empty-string values stay."""
    return rec.drop_tombstones(_records(spark, folder)).select(*RECORD_OUT)


DROP_TOMBSTONES_SQL = """SELECT "key", "value", topic, "partition", "offset" FROM change_records WHERE "value" IS NOT NULL"""


def dedupe_replayed_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per topic position; a restart's re-delivered copies collapse."""
    return rec.dedupe_records(_records(spark, folder)).select(*RECORD_OUT, "timestamp")


DEDUPE_REPLAYED_RECORDS_SQL = """SELECT DISTINCT "key", "value", topic, "partition", "offset", "timestamp" FROM change_records"""


def decode_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope fields of each product record; nulls where absent or of the wrong kind."""
    records = rec.drop_tombstones(_records(spark, folder, [PRODUCTS_TOPIC]))
    env = parse_envelopes(records, ["id", "description", "value", "timestamp"])
    b, a = F.col("before_img"), F.col("after_img")
    return env.select(
        "partition",
        "offset",
        "op",
        "source_table",
        "lsn",
        read_leaf(b.id, "string").alias("before_id"),
        read_leaf(a.id, "string").alias("after_id"),
        read_leaf(a.description, "string").alias("after_description"),
        read_leaf(a.value, "number").alias("after_value"),
        read_leaf(a.timestamp, "integer").alias("after_timestamp"),
    )


_ENV_FIELDS_SQL = f"""
    CASE WHEN json_type(j, '$.payload.op') = 'VARCHAR' THEN json_extract_string(j, '$.payload.op') END AS op,
    CASE WHEN json_type(j, '$.payload.source.table') = 'VARCHAR' THEN json_extract_string(j, '$.payload.source.table') END AS source_table,
    CASE WHEN json_type(j, '$.payload.source.lsn') IN {INT_KINDS} THEN CAST(json_extract(j, '$.payload.source.lsn') AS BIGINT) END AS lsn"""

DECODE_ENVELOPE_SQL = f"""WITH rec AS (
  SELECT "partition", "offset",
         CASE WHEN json_valid("value") AND json_type("value"::JSON) = 'OBJECT' THEN "value"::JSON END AS j
  FROM change_records WHERE topic = 'shopsrv.public.products' AND "value" IS NOT NULL
)
SELECT "partition", "offset",{_ENV_FIELDS_SQL},
  CASE WHEN json_type(j, '$.payload.before.id') = 'VARCHAR' THEN json_extract_string(j, '$.payload.before.id') END AS before_id,
  CASE WHEN json_type(j, '$.payload.after.id') = 'VARCHAR' THEN json_extract_string(j, '$.payload.after.id') END AS after_id,
  CASE WHEN json_type(j, '$.payload.after.description') = 'VARCHAR' THEN json_extract_string(j, '$.payload.after.description') END AS after_description,
  CASE WHEN json_type(j, '$.payload.after.value') IN {NUM_KINDS} THEN CAST(json_extract(j, '$.payload.after.value') AS DOUBLE) END AS after_value,
  CASE WHEN json_type(j, '$.payload.after.timestamp') IN {INT_KINDS} THEN CAST(json_extract(j, '$.payload.after.timestamp') AS BIGINT) END AS after_timestamp
FROM rec"""


def operation_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's operation code and label, for every record with a text ``payload.op``."""
    env = parse_envelopes(rec.drop_tombstones(_records(spark, folder)))
    return env.where(F.col("is_object") & F.col("op").isNotNull()).select(
        "topic", "partition", "offset", "op", op_label(F.col("op")).alias("operation")
    )


OPERATION_NAME_SQL = """WITH rec AS (
  SELECT topic, "partition", "offset",
         CASE WHEN json_valid("value") AND json_type("value"::JSON) = 'OBJECT' THEN "value"::JSON END AS j
  FROM change_records WHERE "value" IS NOT NULL
), ops AS (
  SELECT topic, "partition", "offset",
         CASE WHEN json_type(j, '$.payload.op') = 'VARCHAR' THEN json_extract_string(j, '$.payload.op') END AS op
  FROM rec WHERE j IS NOT NULL
)
SELECT topic, "partition", "offset", op,
  CASE op WHEN 'c' THEN 'create' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete'
          WHEN 'r' THEN 'read (applies to only snapshots)' WHEN 't' THEN 'truncate' WHEN 'm' THEN 'message' END AS operation
FROM ops WHERE op IS NOT NULL"""


# The product row image without the fields that only later rows carry.
PRODUCT_IMAGE = TableSpec(
    "products",
    PRODUCTS_TOPIC,
    "string",
    (Field("description", "string"), Field("value", "number"), Field("timestamp", "integer")),
)


def row_image(spark: SparkSession, folder: str) -> DataFrame:
    """The row image of each product record with a row operation: before for d, else after."""
    decoded = decode_changes(rec.drop_tombstones(_records(spark, folder, [PRODUCTS_TOPIC])), PRODUCT_IMAGE)
    return decoded.where(F.col("op").isin(list(ROW_OPS))).select(
        "partition", "offset", "op", "id", "description", "value", "timestamp"
    )


_PRODUCT_DEC = decoded_changes_cte(
    "topic = 'shopsrv.public.products'", "string", {"description": "string", "value": "number", "timestamp": "integer"}
)

ROW_IMAGE_SQL = f"""WITH {_PRODUCT_DEC}
SELECT "partition", "offset", op, id, description, "value", "timestamp" FROM dec WHERE op IN ('r','c','u','d')"""


def _distinct_product_changes(spark: SparkSession, folder: str, ops: tuple[str, ...] = ROW_OPS) -> DataFrame:
    return distinct_changes(valid_changes(decoded_products(spark, folder), tuple(ops)), CHANGE_COLUMNS)


def normalize_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid product changes with their operation label; rejects are written aside."""
    out = run_dir(spark, "normalize_changes")
    # Decoded once for both outputs: the dead-letter table and the changes.
    decoded = narrow_decoded(decoded_products(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected_records(decoded).write.mode("overwrite").parquet(f"{out}/rejects")
        changes = distinct_changes(valid_changes(decoded), ["source_table", *CHANGE_COLUMNS])
        changes.select(
            op_label(F.col("op")).alias("operation"),
            F.col("source_table").alias("table"),
            "id",
            "description",
            "value",
            "timestamp_us",
            F.col("lsn").alias("seq"),
        ).write.mode("overwrite").parquet(f"{out}/changes")
    finally:
        decoded.unpersist()
    return spark.read.parquet(f"{out}/changes")


NORMALIZE_CHANGES_SQL = (
    PRODUCT_CHANGES_CTE
    + """
SELECT CASE op WHEN 'c' THEN 'create' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete'
               WHEN 'r' THEN 'read (applies to only snapshots)' END AS operation,
       source_table AS "table", id, description, "value", timestamp_us, lsn AS seq
FROM rc"""
)


def flag_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised changes with ``is_deleted``; a delete keeps only its id."""
    return docs.flag_deletes(_distinct_product_changes(spark, folder))


FLAG_DELETES_SQL = (
    PRODUCT_CHANGES_CTE
    + """
SELECT lsn AS seq, id, op = 'd' AS is_deleted,
       CASE WHEN op <> 'd' THEN description END AS description,
       CASE WHEN op <> 'd' THEN "value" END AS "value",
       CASE WHEN op <> 'd' THEN timestamp_us END AS timestamp_us
FROM rc"""
)


def to_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One index document per distinct valid product change."""
    return docs.to_documents(_distinct_product_changes(spark, folder))


TO_DOCUMENTS_SQL = (
    PRODUCT_CHANGES_CTE
    + f"""
SELECT lsn AS seq, id, op = 'd' AS is_deleted,
       CASE WHEN op <> 'd' THEN description END AS description,
       CASE WHEN op <> 'd' THEN "value" END AS "value",
       CASE WHEN op <> 'd' THEN {iso('timestamp_us')} END AS "timestamp",
       CASE WHEN op <> 'd' THEN "value" * 2 END AS derived
FROM rc"""
)


def derive_value(spark: SparkSession, folder: str) -> DataFrame:
    """``derived = value * 2`` for each distinct valid non-delete product change."""
    changes = _distinct_product_changes(spark, folder, ("r", "c", "u"))
    return changes.select(F.col("lsn").alias("seq"), "value", (F.col("value") * F.lit(2.0)).alias("derived"))


DERIVE_VALUE_SQL = PRODUCT_CHANGES_CTE + """
SELECT lsn AS seq, "value", "value" * 2 AS derived FROM rc WHERE op <> 'd'"""


def micros_to_iso(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct row time (epoch microseconds) of valid product changes, as ISO text."""
    changes = valid_changes(decoded_products(spark, folder))
    times = changes.where(F.col("timestamp_us").isNotNull()).select("timestamp_us").distinct()
    return times.select("timestamp_us", iso_text(F.col("timestamp_us")).alias("iso"))


MICROS_TO_ISO_SQL = PRODUCT_CHANGES_CTE + f"""
SELECT DISTINCT timestamp_us, {iso('timestamp_us')} AS iso FROM rc WHERE timestamp_us IS NOT NULL"""


def select_sources(
    spark: SparkSession,
    folder: str,
    databases: Sequence[str] | None = None,
    schemas: Sequence[str] | None = ("inventory",),
    tables: Sequence[str] | None = None,
    topics: Sequence[str] | None = None,
) -> DataFrame:
    """Records from the listed databases, schemas, tables and topics (unset lists admit all).

    Records without a parseable source and tombstones are not kept.
    """
    env = parse_envelopes(rec.drop_tombstones(_records(spark, folder, topics)))
    keep = (
        F.col("has_source")
        & rec.in_list(F.col("source_db"), databases)
        & rec.in_list(F.col("source_schema"), schemas)
        & rec.in_list(F.col("source_table"), tables)
    )
    return env.where(keep).select(*RECORD_OUT)


SELECT_SOURCES_SQL = """WITH rec AS (
  SELECT "key", "value", topic, "partition", "offset",
         CASE WHEN json_valid("value") AND json_type("value"::JSON) = 'OBJECT' THEN "value"::JSON END AS j
  FROM change_records WHERE "value" IS NOT NULL
)
SELECT "key", "value", topic, "partition", "offset" FROM rec
WHERE j IS NOT NULL AND json_type(j, '$.payload.source.schema') = 'VARCHAR'
  AND json_extract_string(j, '$.payload.source.schema') IN ('inventory')"""


def document_id(spark: SparkSession, folder: str) -> DataFrame:
    """The document identity of each product and member record: the image's id as text."""
    records = rec.drop_tombstones(_records(spark, folder, [PRODUCTS_TOPIC, MEMBERS_TOPIC]))
    env = parse_envelopes(records)
    img = F.when(F.col("op") == F.lit("d"), F.col("before_img")).otherwise(F.col("after_img"))
    ids = env.select("topic", "partition", "offset", id_text(img.id).alias("doc_id"))
    return ids.where(F.col("doc_id").isNotNull())


DOCUMENT_ID_SQL = f"""WITH rec AS (
  SELECT topic, "partition", "offset",
         CASE WHEN json_valid("value") AND json_type("value"::JSON) = 'OBJECT' THEN "value"::JSON END AS j
  FROM change_records
  WHERE topic IN ('shopsrv.public.products', 'shopsrv.inventory.members') AND "value" IS NOT NULL
), img AS (
  SELECT topic, "partition", "offset",
    CASE WHEN json_type(j, '$.payload.op') = 'VARCHAR' AND json_extract_string(j, '$.payload.op') = 'd'
         THEN json_extract(j, '$.payload.before') ELSE json_extract(j, '$.payload.after') END AS im
  FROM rec WHERE j IS NOT NULL
)
SELECT topic, "partition", "offset",
  CASE WHEN json_type(im, '$.id') = 'VARCHAR' THEN json_extract_string(im, '$.id')
       WHEN json_type(im, '$.id') IN {INT_KINDS} THEN CAST(CAST(json_extract(im, '$.id') AS BIGINT) AS VARCHAR) END AS doc_id
FROM img WHERE doc_id IS NOT NULL"""


def documents_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Per id, its last change as JSON text: a full document, or a two-field stub for a delete."""
    changes = valid_changes(decoded_products(spark, folder))
    last = latest_per_key(changes, ["id"], "lsn", ["op", "description", "value", "timestamp_us"])
    return docs.documents_to_json(docs.to_documents(last))


def source_size(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each live index document's JSON source (the index's ``_size``)."""
    return docs.source_size(current_products(spark, folder))


def split_records(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(valid records unchanged, rejected records with reason) of the captured tables' topics."""
    prepare(spark)
    decoded = None
    for spec in CAPTURED_TABLES:
        part = decode_changes(rec.drop_tombstones(_records(spark, folder, [spec.topic])), spec).select(
            "key", "raw_value", "topic", "partition", "offset", "record_ts", "reason"
        )
        decoded = part if decoded is None else decoded.unionByName(part)
    valid = decoded.where(F.col("reason").isNull()).select(
        "key", F.col("raw_value").alias("value"), "topic", "partition", "offset", F.col("record_ts").alias("timestamp")
    )
    # Rejects are rare; removing replayed copies after the split keeps that shuffle small.
    rejects = rec.dedupe_records(rejected_records(decoded))
    return valid, rejects


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write unusable records to a dead-letter table, each with its first failing reason."""
    _valid, rejects = split_records(spark, folder)
    out = run_dir(spark, "split_rejects") + "/dead_letter"
    rejects.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("topic", "partition", "offset", "value", "reason")


_MEMBER_DEC = decoded_changes_cte("topic = 'shopsrv.inventory.members'", "integer", {"first_name": "string"})

SPLIT_REJECTS_SQL = f"""WITH p AS (WITH {_PRODUCT_DEC} SELECT topic, "partition", "offset", raw_value AS "value", reason FROM dec),
m AS (WITH {_MEMBER_DEC} SELECT topic, "partition", "offset", raw_value AS "value", reason FROM dec)
SELECT DISTINCT * FROM (SELECT * FROM p UNION ALL SELECT * FROM m) WHERE reason IS NOT NULL"""


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per topic and reason."""
    _valid, rejects = split_records(spark, folder)
    return rejects.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))


REJECT_SUMMARY_SQL = f"""WITH r AS ({SPLIT_REJECTS_SQL})
SELECT topic, reason, count(*) AS records FROM r GROUP BY topic, reason"""


def tokens_hook(df: DataFrame) -> DataFrame:
    """Example per-record hook: one row per description token, none for an empty text."""
    return df.select("id", F.explode(analyze_text(F.col("description"))).alias("token"))


def record_transform_hook(
    spark: SparkSession, folder: str, hook: Callable[[DataFrame], DataFrame] = tokens_hook
) -> DataFrame:
    """Run a user hook that emits zero or more rows per record over the live documents.

    The hook is any DataFrame -> DataFrame function (``select``/``explode``/
    ``where``), so it runs inside the same Spark stage as the sync.
    """
    return current_products(spark, folder).transform(hook)
