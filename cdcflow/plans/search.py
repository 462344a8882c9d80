"""Search jobs over the product index: term queries, saved queries, term statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.text import analyze_text
from cdcflow.operators import documents as docs
from cdcflow.operators.envelope import valid_changes
from cdcflow.operators.search import must, percolate, search, terms
from cdcflow.plans.catalog import load
from cdcflow.plans.result_sql import CURRENT_PRODUCTS_CTE, PRODUCT_CHANGES_CTE, tokens
from cdcflow.plans.sync import current_products, decoded_products


def term_search(
    spark: SparkSession, folder: str, field: str = "description", values: Sequence[str] = ("product",)
) -> DataFrame:
    """Live product documents whose ``field`` holds any of ``values``."""
    return search(current_products(spark, folder), {field: list(values)})


TERM_SEARCH_SQL = CURRENT_PRODUCTS_CTE + f"""
SELECT * FROM cur WHERE list_contains({tokens('description')}, 'product')"""


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored index document that is not marked deleted (null counts as live)."""
    index = load(spark, folder, "index_docs")
    return index.where(~F.coalesce(F.col("is_deleted"), F.lit(False)))


READ_INDEX_SQL = "SELECT * FROM index_docs WHERE is_deleted IS NOT TRUE"


def terms_match(
    spark: SparkSession,
    folder: str,
    field: str = "description",
    values: Sequence[str] = ("widget", "product", "café"),
) -> DataFrame:
    """Index documents whose ``field`` holds any term (tokens for text, whole value for keywords)."""
    return search(load(spark, folder, "index_docs"), {field: list(values)}).select("id", "description")


TERMS_MATCH_SQL = f"""SELECT id, description FROM index_docs
WHERE list_has_any({tokens('description')}, ['widget', 'product', 'café'])"""


def must_all_clauses(
    spark: SparkSession,
    folder: str,
    query: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Index documents matching every clause; default (red or blue) and widget in description."""
    index = load(spark, folder, "index_docs")
    if query is None:
        cond = must(terms("description", ["red", "blue"]), terms("description", ["widget"]))
        return index.where(cond).select("id", "description")
    return search(index, query).select("id", "description")


MUST_ALL_CLAUSES_SQL = f"""SELECT id, description FROM index_docs
WHERE list_has_any({tokens('description')}, ['red', 'blue']) AND list_contains({tokens('description')}, 'widget')"""


def analyze_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case word tokens of each index document's description."""
    index = load(spark, folder, "index_docs")
    return index.select("id", analyze_text(F.col("description")).alias("tokens"))


ANALYZE_TEXT_SQL = f"SELECT id, {tokens('description')} AS tokens FROM index_docs"


def apply_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Index documents typed by the index mapping."""
    return docs.apply_mapping(load(spark, folder, "index_docs"))


APPLY_MAPPING_SQL = f"""SELECT id, description, {tokens('description')} AS description_tokens, "value",
  CASE WHEN regexp_full_match("timestamp", '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}Z')
       THEN try_cast(replace(replace("timestamp", 'T', ' '), 'Z', '') AS TIMESTAMP) AT TIME ZONE 'UTC' END AS "timestamp",
  derived, is_deleted
FROM index_docs"""


def document_size(spark: SparkSession, folder: str) -> DataFrame:
    """For each hit of the ``product`` term search, the summed text length of its fields."""
    return docs.document_size(term_search(spark, folder))


def run_saved_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved term search run against the stored index: (query_id, id) per match."""
    index = read_index(spark, folder)
    saved = load(spark, folder, "saved_queries")
    return percolate(index.select("id", "description", "category"), saved, ["id"]).select("query_id", "id")


def saved_query_match_sql(docs_cte: str, doc_key: str) -> str:
    return f"""{docs_cte}, sq AS (
  SELECT DISTINCT query_id, clause_id, field, term FROM saved_queries
), nclauses AS (
  SELECT query_id, count(DISTINCT clause_id) AS clauses FROM sq GROUP BY query_id
), hits AS (
  SELECT DISTINCT {doc_key}, sq.query_id, sq.clause_id
  FROM d JOIN sq ON sq.term IS NOT NULL AND sq.term <> '' AND (
       (sq.field = 'description' AND list_contains({tokens('d.description')}, sq.term))
    OR (sq.field = 'id' AND d.id = sq.term)
    OR (sq.field = 'category' AND d.category = sq.term))
), per AS (
  SELECT {doc_key.replace('d.', '')}, query_id, count(*) AS hit FROM hits GROUP BY ALL
)"""


RUN_SAVED_QUERIES_SQL = (
    saved_query_match_sql("WITH d AS (SELECT id, description, category FROM index_docs WHERE is_deleted IS NOT TRUE)", "d.id")
    + """
SELECT per.query_id, per.id FROM per JOIN nclauses USING (query_id) WHERE hit = clauses"""
)


def percolate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """For each distinct valid non-delete product change, the saved searches its document matches."""
    changes = valid_changes(decoded_products(spark, folder), ("r", "c", "u"))
    saved = load(spark, folder, "saved_queries")
    doc = changes.select(F.col("lsn").alias("seq"), "id", "description", "category")
    return percolate(doc, saved, ["seq", "id"]).select("seq", "id", "query_id")


PERCOLATE_CHANGES_SQL = (
    saved_query_match_sql(
        PRODUCT_CHANGES_CTE
        + ", d AS (SELECT lsn AS seq, id, description, category FROM rc WHERE op <> 'd')",
        "d.seq, d.id",
    )
    + """
SELECT per.seq, per.id, per.query_id FROM per JOIN nclauses USING (query_id) WHERE hit = clauses"""
)


def index_term_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The term dictionary of the index's description field.

    One aggregation keyed by token: each token occurrence counts once toward
    ``occurrences`` and each distinct token of a document once toward
    ``docs``; partial aggregation shrinks frequent tokens before the shuffle.
    """
    index = load(spark, folder, "index_docs")
    toks = index.select(analyze_text(F.col("description")).alias("t"))
    marked = F.concat(
        F.transform("t", lambda x: F.struct(x.alias("token"), F.lit(0).alias("doc"))),
        F.transform(F.array_distinct("t"), lambda x: F.struct(x.alias("token"), F.lit(1).alias("doc"))),
    )
    # The outer form keeps the planner from running the analyser once more in a filter.
    seen = toks.select(F.inline_outer(marked)).where(F.col("token").isNotNull())
    return seen.groupBy("token").agg(
        F.sum("doc").alias("docs"), F.sum(F.lit(1) - F.col("doc")).alias("occurrences")
    )


INDEX_TERM_STATS_SQL = f"""WITH t AS (SELECT id, unnest({tokens('description')}) AS token FROM index_docs)
SELECT token, count(DISTINCT id) AS docs, count(*) AS occurrences FROM t GROUP BY token"""
