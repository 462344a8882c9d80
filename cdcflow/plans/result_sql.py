"""DuckDB SQL that states what the jobs return, used to test them.

Tables are views under their own names (``change_records``, ...). The
fragments below decode change envelopes the way :mod:`cdcflow.operators.envelope`
does, with DuckDB's JSON functions, so each job's result SQL reads like
its definition.
"""

from __future__ import annotations

ISO_SQL = "strftime(make_timestamp({v} - ({v} % 1000)), '%Y-%m-%dT%H:%M:%S.%gZ')"

INT_KINDS = "('BIGINT','UBIGINT')"
NUM_KINDS = "('BIGINT','UBIGINT','DOUBLE','HUGEINT')"


def iso(expr: str) -> str:
    """SQL for epoch microseconds -> ISO text truncated toward zero to milliseconds."""
    return ISO_SQL.format(v=expr)


def decoded_changes_cte(topic_filter: str, key_kind: str, fields: dict[str, str]) -> str:
    """CTEs ``rec``, ``env`` and ``dec``: records decoded with a reject reason.

    ``fields`` maps an image field to its kind: string, number or integer.
    """
    key_ok = "json_type(im, '$.id') = 'VARCHAR'" if key_kind == "string" else f"json_type(im, '$.id') IN {INT_KINDS}"
    id_expr = (
        "CASE WHEN json_type(im, '$.id') = 'VARCHAR' THEN json_extract_string(im, '$.id') END"
        if key_kind == "string"
        else f"CASE WHEN json_type(im, '$.id') IN {INT_KINDS} THEN CAST(CAST(json_extract(im, '$.id') AS BIGINT) AS VARCHAR) END"
    )
    reads = []
    checks = []
    for name, kind in fields.items():
        t = f"json_type(im, '$.{name}')"
        if kind == "string":
            reads.append(f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(im, '$.{name}') END AS \"{name}\"")
        elif kind == "number":
            reads.append(f"CASE WHEN {t} IN {NUM_KINDS} THEN CAST(json_extract(im, '$.{name}') AS DOUBLE) END AS \"{name}\"")
            checks.append(f"({t} IS NULL OR {t} = 'NULL' OR {t} IN {NUM_KINDS})")
        else:
            reads.append(f"CASE WHEN {t} IN {INT_KINDS} THEN CAST(json_extract(im, '$.{name}') AS BIGINT) END AS \"{name}\"")
            checks.append(f"({t} IS NULL OR {t} = 'NULL' OR {t} IN {INT_KINDS})")
    types_ok = " AND ".join([key_ok, *checks])
    reads_sql = ",\n    ".join(reads) if reads else "NULL AS _none"
    return f"""rec AS (
  SELECT "key", "value" AS raw_value, topic, "partition", "offset", "timestamp" AS record_ts,
         CASE WHEN json_valid("value") AND json_type("value"::JSON) = 'OBJECT' THEN "value"::JSON END AS j
  FROM change_records
  WHERE {topic_filter} AND "value" IS NOT NULL
), env AS (
  SELECT *,
    json_type(j, '$.payload') = 'OBJECT' AS has_payload,
    CASE WHEN json_type(j, '$.payload.op') = 'VARCHAR' THEN json_extract_string(j, '$.payload.op') END AS op,
    CASE WHEN json_type(j, '$.payload.source.table') = 'VARCHAR' THEN json_extract_string(j, '$.payload.source.table') END AS source_table,
    CASE WHEN json_type(j, '$.payload.source.lsn') IN {INT_KINDS} THEN CAST(json_extract(j, '$.payload.source.lsn') AS BIGINT) END AS lsn,
    CASE WHEN json_type(j, '$.payload.source.ts_ms') IN {INT_KINDS} THEN CAST(json_extract(j, '$.payload.source.ts_ms') AS BIGINT) END AS commit_ms,
    CASE WHEN json_type(j, '$.payload.ts_ms') IN {INT_KINDS} THEN CAST(json_extract(j, '$.payload.ts_ms') AS BIGINT) END AS emit_ms
  FROM rec
), img AS (
  SELECT *,
    CASE WHEN op = 'd' THEN json_extract(j, '$.payload.before') ELSE json_extract(j, '$.payload.after') END AS im
  FROM env
), dec AS (
  SELECT "key", raw_value, topic, "partition", "offset", record_ts, op, source_table, lsn, commit_ms, emit_ms,
    CASE WHEN op IN ('r','c','u','d') THEN {id_expr} END AS id,
    {reads_sql},
    CASE
      WHEN j IS NULL THEN 'invalid_json'
      WHEN NOT coalesce(has_payload, false) THEN 'no_payload'
      WHEN op IS NULL OR op NOT IN ('r','c','u','d','t','m') THEN 'unknown_op'
      WHEN source_table IS NULL OR lsn IS NULL THEN 'no_source'
      WHEN op IN ('r','c','u','d') AND (coalesce(json_type(im), 'NULL') <> 'OBJECT'
           OR coalesce(json_type(im, '$.id'), 'NULL') = 'NULL') THEN 'missing_id'
      WHEN op IN ('r','c','u','d') AND NOT ({types_ok}) THEN 'bad_type'
    END AS reason
  FROM img
)"""


PRODUCT_FIELDS = {"description": "string", "value": "number", "timestamp": "integer", "category": "string"}
MEMBER_FIELDS = {"first_name": "string"}

# Decoded product changes (``dec``) and the distinct valid ones (``pc``),
# with the row time renamed ``timestamp_us``.
PRODUCT_CHANGES_CTE = (
    "WITH "
    + decoded_changes_cte("topic = 'shopsrv.public.products'", "string", PRODUCT_FIELDS)
    + """, pc AS (
  SELECT DISTINCT op, source_table, lsn, commit_ms, id, description, "value", "timestamp" AS timestamp_us, category
  FROM dec WHERE reason IS NULL AND op IN ('r','c','u','d','t')
), trunc AS (
  SELECT max(lsn) AS truncated_at FROM pc WHERE op = 't'
), rc AS (
  SELECT * FROM pc WHERE op IN ('r','c','u','d')
)"""
)

MEMBER_CHANGES_CTE = (
    "WITH "
    + decoded_changes_cte("topic = 'shopsrv.inventory.members'", "integer", MEMBER_FIELDS)
    + """, mc AS (
  SELECT DISTINCT op, source_table, lsn, id, first_name
  FROM dec WHERE reason IS NULL AND op IN ('r','c','u','d','t')
)"""
)

# The current product index: per id the highest-lsn change, truncates and deletes applied.
CURRENT_PRODUCTS_CTE = (
    PRODUCT_CHANGES_CTE
    + """, last AS (
  SELECT * FROM rc QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
), cur AS (
  SELECT l.id, false AS is_deleted, l.description, l."value",
         """
    + iso("l.timestamp_us")
    + """ AS "timestamp",
         l."value" * 2 AS derived
  FROM last l, trunc t
  WHERE l.op <> 'd' AND (t.truncated_at IS NULL OR l.lsn > t.truncated_at)
)"""
)

TOKENS_SQL = "regexp_extract_all(lower({c}), '[\\p{{L}}\\p{{N}}_]+(?:[''.][\\p{{L}}\\p{{N}}_]+)*')"


def tokens(col: str) -> str:
    """SQL for the analyser's tokens of a text column."""
    return TOKENS_SQL.format(c=col)
