"""Decode change envelopes and validate them.

A record's value is a JSON envelope ``{"payload": {"op", "source", "before",
"after", "ts_ms"}}``. It is parsed once per record by ``from_json`` into a
struct whose leaves are Variants, so each field keeps its JSON kind (text,
integer, number, null) and ``"value": "abc"`` is told apart from
``"value": null``. All of it is built-in JVM expressions inside one narrow
stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.operations import KNOWN_OPS, ROW_OPS
from cdcflow.session import spread_for_cpu

INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
FLOAT_KINDS = ["DOUBLE", "FLOAT"]

# Dead-letter reasons, in the order records are checked.
REJECT_REASONS = (
    "invalid_json",
    "no_payload",
    "unknown_op",
    "no_source",
    "missing_id",
    "bad_type",
)


@dataclass(frozen=True)
class Field:
    """A row field read from the row image. ``kind`` is string, number, float or integer.

    Number and integer fields are checked: any other JSON kind but null
    rejects the record. ``float`` is a number that may also be one of the
    text spellings JSON writers use for non-finite doubles (``"NaN"``,
    ``"Infinity"``, ``"-Infinity"``). String fields are read when the JSON
    value is text.
    """

    name: str
    kind: str


@dataclass(frozen=True)
class TableSpec:
    """What a valid change of one captured table looks like."""

    name: str
    topic: str
    key_kind: str
    fields: tuple[Field, ...]
    key: str = "id"

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]


def _is_integer(kind: Column) -> Column:
    return kind.isin(INTEGER_KINDS)


def _is_number(kind: Column) -> Column:
    return kind.isin(INTEGER_KINDS + FLOAT_KINDS) | kind.startswith("DECIMAL")


def _is_null(kind: Column) -> Column:
    return kind.isNull() | (kind == F.lit("VOID"))


# Text spellings of non-finite doubles, as JSON writers emit them.
NON_FINITE = ["NaN", "Infinity", "-Infinity"]


def read_leaf(v: Column, want: str, kind: Column | None = None) -> Column:
    """The value of a Variant leaf as ``want`` (string, number, float or integer).

    Null when the leaf is null, absent or of another JSON kind; ``float``
    also accepts the text spellings of non-finite doubles. Pass ``kind``
    (``schema_of_variant`` of the leaf) when it is already computed.
    """
    kind = F.schema_of_variant(v) if kind is None else kind
    if want == "string":
        return F.when(kind == F.lit("STRING"), v.cast("string"))
    if want == "integer":
        return F.when(_is_integer(kind), v.cast("bigint"))
    number = F.when(_is_number(kind), v.cast("double"))
    if want == "number":
        return number
    text = F.when(kind == F.lit("STRING"), v.cast("string"))
    return F.coalesce(number, F.when(text.isin(NON_FINITE), text.cast("double")))


def leaf_fits(v: Column, want: str, kind: Column | None = None) -> Column:
    """True when a Variant leaf is null, absent or of the wanted kind."""
    kind = F.schema_of_variant(v) if kind is None else kind
    ok = {
        "string": kind == F.lit("STRING"),
        "number": _is_number(kind),
        "integer": _is_integer(kind),
        "float": _is_number(kind) | read_leaf(v, "float", kind).isNotNull(),
    }[want]
    return _is_null(kind) | ok


def id_text(v: Column, key_kind: str | None = None, kind: Column | None = None) -> Column:
    """A row id leaf as text: text ids unchanged, integer ids in plain decimal.

    ``key_kind`` restricts it to one kind (``string`` or ``integer``).
    """
    kind = F.schema_of_variant(v) if kind is None else kind
    as_text = read_leaf(v, "string", kind)
    as_int = read_leaf(v, "integer", kind).cast("string")
    return {"string": as_text, "integer": as_int}.get(key_kind, F.coalesce(as_text, as_int))


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def envelope_schema(image_fields: tuple[str, ...] | list[str] = ("id",)) -> str:
    """The envelope as a struct whose leaves are Variants.

    ``from_json`` fills it in one streaming pass over the text, and each leaf
    keeps its JSON kind (text, integer, number, null), which typed fields
    would lose. Row images hold ``image_fields``; unlisted fields are skipped.
    """
    image = "struct<" + ", ".join(f"`{n}`: variant" for n in image_fields) + ">"
    return (
        "payload: struct<op: variant, ts_ms: variant, "
        "source: struct<db: variant, schema: variant, `table`: variant, lsn: variant, ts_ms: variant>, "
        f"before: {image}, after: {image}>"
    )


def parse_objects(records: DataFrame, fields: str) -> DataFrame:
    """Records with ``_e``: the ``fields`` (DDL) of the value, or null if the value is not exactly one JSON object."""
    # The parser stops after the first complete value. Wrapped like this, the
    # value is one JSON object exactly if the list holds one object and the
    # mark behind it is read; for any other text every parsed column is null.
    # Text that closes the list itself and opens another shows in the keys.
    wrapped = F.concat(F.lit('{"r":['), F.col("value"), F.lit('],"z":1}'))
    schema = f"r array<struct<{fields}>>, z int"
    parsed = spread_for_cpu(records).select(*records.columns, F.from_json(wrapped, schema, STRICT_JSON).alias("_j"))
    closes_list = F.col("value").rlike(r"\}\s*\]\s*,")
    one_object = (F.size("_j.r") == 1) & (F.col("_j.z") == 1) & (~closes_list | (F.json_object_keys(wrapped) == F.array(F.lit("r"), F.lit("z"))))
    return parsed.select(*records.columns, F.when(one_object, F.col("_j.r")[0]).alias("_e"))


def parse_envelopes(
    records: DataFrame, image_fields: tuple[str, ...] | list[str] = ("id",), fence: bool = True
) -> DataFrame:
    """Parse each record's value once; add envelope fields, keep the record columns.

    Adds ``is_object``, ``has_payload``, ``has_source``, ``op``,
    ``source_db``, ``source_schema``, ``source_table``, ``lsn``,
    ``commit_ms`` (``payload.source.ts_ms``), ``emit_ms`` (``payload.ts_ms``)
    and the row images (``before_img``, ``after_img``: structs of Variants
    with ``image_fields``, null when absent or not an object). Fields are
    null when absent, null or of the wrong JSON kind. ``fence=False`` leaves
    the result open for a caller that fences its own, wider projection.
    """
    shaped = parse_objects(records, envelope_schema(image_fields))
    p = F.col("_e.payload")
    src = F.col("_e.payload.source")
    out = shaped.select(
        *records.columns,
        F.col("_e").isNotNull().alias("is_object"),
        p.isNotNull().alias("has_payload"),
        src.isNotNull().alias("has_source"),
        read_leaf(p.op, "string").alias("op"),
        read_leaf(src.db, "string").alias("source_db"),
        read_leaf(src.schema, "string").alias("source_schema"),
        read_leaf(src.table, "string").alias("source_table"),
        read_leaf(src.lsn, "integer").alias("lsn"),
        read_leaf(src.ts_ms, "integer").alias("commit_ms"),
        read_leaf(p.ts_ms, "integer").alias("emit_ms"),
        p.before.alias("before_img"),
        p.after.alias("after_img"),
    )
    return _fence(out, records.columns) if fence else out


def _fence(df: DataFrame, passthrough: list[str]) -> DataFrame:
    """Compute the derived columns of ``df`` once per row, behind a generator.

    Later filters refer to the generator's output and cannot be pushed into
    (and so re-evaluate) the expressions that produced it. ``passthrough``
    columns stay outside the generator, so unused ones are still pruned from
    the scan and filters on them are still pushed down.
    """
    derived = [c for c in df.columns if c not in passthrough]
    return df.select(*passthrough, F.inline(F.array(F.struct(*derived))))


def decode_changes(
    records: DataFrame, spec: TableSpec | None = None, position: str = "lsn", needs_table: bool = True
) -> DataFrame:
    """Decode records into changes with their row image and a reject reason.

    The row image is ``before`` for a delete and ``after`` otherwise. With a
    ``spec``, the image's fields are read with their declared types and the
    record is checked; ``reason`` is the first failing check of
    :data:`REJECT_REASONS`, or null for a valid record. Without a spec, ``id``
    is read as text or integer and no reason is given.

    Output: record columns (``value`` renamed ``raw_value``, ``timestamp``
    renamed ``record_ts``), envelope fields, ``id``, the spec's fields and
    ``reason``.

    ``position`` names what orders changes: the log position ``source.lsn``
    (required), or ``offset`` for topics whose envelopes carry none; the
    offset then becomes ``lsn``, which orders a key's changes because all
    records of one key share a topic partition. Without ``needs_table``, a
    change is valid even if it does not name its table.
    """
    fields = spec.fields if spec else ()
    key_kind = spec.key_kind if spec else None
    key = spec.key if spec else "id"
    names = [key, *[f.name for f in fields]]
    env = parse_envelopes(records, names, fence=False)
    img = F.when(F.col("op") == F.lit("d"), F.col("before_img")).otherwise(F.col("after_img"))
    record_cols = ["key", "value", "topic", "partition", "offset", "timestamp"]
    envelope_cols = ["is_object", "has_payload", "op", "source_db", "source_schema", "source_table", "lsn", "commit_ms", "emit_ms"]
    # Each image leaf and its JSON kind become columns of their own, so the
    # kind is computed once and shared by the value, the type check and the
    # reject reason.
    leaves = env.select(
        *record_cols,
        *envelope_cols,
        img.isNull().alias("_no_image"),
        img[key].alias("_v_id"),
        *[img[f.name].alias("_v_" + f.name) for f in fields],
    ).select(
        *record_cols,
        *envelope_cols,
        "_no_image",
        *[F.col("_v_" + n) for n in ["id", *names[1:]]],
        *[F.schema_of_variant(F.col("_v_" + n)).alias("_k_" + n) for n in ["id", *names[1:]]],
    )
    row_op = F.col("op").isin(list(ROW_OPS))
    id_kind = F.col("_k_id")
    ids = id_text(F.col("_v_id"), key_kind, id_kind)
    cols = [
        F.col("key"),
        F.col("value").alias("raw_value"),
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("record_ts"),
        "op",
        "source_db",
        "source_schema",
        "source_table",
        F.col("offset").alias("lsn") if position == "offset" else F.col("lsn"),
        "commit_ms",
        "emit_ms",
        F.when(row_op, ids).alias("id"),
        *[F.when(row_op, read_leaf(F.col("_v_" + f.name), f.kind, F.col("_k_" + f.name))).alias(f.name) for f in fields],
    ]
    if spec is not None:
        key_ok = (id_kind == F.lit("STRING")) if spec.key_kind == "string" else _is_integer(id_kind)
        types_ok = key_ok
        for f in fields:
            if f.kind != "string":
                types_ok = types_ok & leaf_fits(F.col("_v_" + f.name), f.kind, F.col("_k_" + f.name))
        reason = (
            F.when(~F.col("is_object"), F.lit("invalid_json"))
            .when(~F.col("has_payload"), F.lit("no_payload"))
            .when(F.col("op").isNull() | ~F.col("op").isin(list(KNOWN_OPS)), F.lit("unknown_op"))
            .when((F.lit(needs_table) & F.col("source_table").isNull()) | F.col(position).isNull(), F.lit("no_source"))
            .when(row_op & (F.col("_no_image") | _is_null(id_kind)), F.lit("missing_id"))
            .when(row_op & ~types_ok, F.lit("bad_type"))
        )
        cols.append(reason.alias("reason"))
    return _fence(leaves.select(*cols), ["key", "raw_value", "topic", "partition", "offset", "record_ts"])


def valid_changes(decoded: DataFrame, ops: tuple[str, ...] = ROW_OPS) -> DataFrame:
    """Records that pass every check and carry one of ``ops``."""
    return decoded.where(F.col("reason").isNull() & F.col("op").isin(list(ops)))


def rejected_records(decoded: DataFrame) -> DataFrame:
    """The dead-letter rows: raw record plus the first failing reason."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", F.col("raw_value").alias("value"), "reason"
    )


def distinct_changes(changes: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per change, with ``lsn`` and ``columns``.

    Replayed records are exact copies, so their decoded rows are equal and
    ``distinct`` over the needed columns collapses them. Grouping on whole
    rows that include the unique ``lsn`` spreads the shuffle evenly whatever
    the hot ids, and plans as a hash aggregate with no buffers.
    """
    return changes.select(*dict.fromkeys(["lsn", *columns])).distinct()
