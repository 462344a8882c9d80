"""The captured shop database: its topics, tables and row shapes.

Jobs take a folder of tables (``<folder>/<name>.parquet``); this module names
the tables and describes what a valid change of each captured table holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdcflow.operators.envelope import Field, TableSpec
from cdcflow.session import prepare

PRODUCTS_TOPIC = "shopsrv.public.products"
MEMBERS_TOPIC = "shopsrv.inventory.members"
MESSAGES_TOPIC = "shopsrv.message"
ALL_TOPICS = (PRODUCTS_TOPIC, MEMBERS_TOPIC, MESSAGES_TOPIC)

PRODUCTS = TableSpec(
    name="products",
    topic=PRODUCTS_TOPIC,
    key_kind="string",
    fields=(
        Field("description", "string"),
        Field("value", "number"),
        Field("timestamp", "integer"),
        Field("category", "string"),
    ),
)

MEMBERS = TableSpec(
    name="members",
    topic=MEMBERS_TOPIC,
    key_kind="integer",
    fields=(Field("first_name", "string"),),
)

CAPTURED_TABLES = (PRODUCTS, MEMBERS)

# Product changes as this library publishes them from table exports: the
# value may be a non-finite double, which JSON can only spell as text.
PUBLISHED_PRODUCTS = TableSpec(
    name="products",
    topic=PRODUCTS_TOPIC,
    key_kind="string",
    fields=(Field("description", "string"), Field("value", "float"), Field("timestamp", "integer")),
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """The table's path for a file stream.

    A stream reads a plain path only if it is a folder. As a pattern it
    matches the table whether it is one file or a folder of part files.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder, with the session pinned to UTC."""
    prepare(spark)
    return spark.read.parquet(table_path(folder, name))
