"""cdcflow: change-data-capture analytics on Spark.

Decode database change events, fold them into current-state tables, search
the resulting documents by term and measure event-time windows, all as
DataFrame transformations that run on Spark executors.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
