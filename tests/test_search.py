import re
from cdcflow.plans.search import index_term_stats, percolate_changes

DOCS = "id string, description string, category string"
SAVED = "query_id bigint, clause_id int, field string, term string"


def test_term_stats_count_documents_and_occurrences(spark, tmp_path):
    docs = [("a", "Red red apple"), ("b", "apple"), ("c", None), ("d", "")]
    spark.createDataFrame(docs, "id string, description string").write.parquet(f"{tmp_path}/index_docs.parquet")
    found = {tuple(r) for r in index_term_stats(spark, str(tmp_path)).select("token", "docs", "occurrences").collect()}
    assert found == {("red", 1, 2), ("apple", 2, 2)}
