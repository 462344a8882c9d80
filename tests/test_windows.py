import datetime as dt

from cdcflow.operators.windows import count_per_window, window_lag

UTC = dt.timezone.utc


def ts(ms):
    return dt.datetime.fromtimestamp(ms / 1000, tz=UTC)


def test_count_per_value_and_total(spark):
    df = spark.createDataFrame([(i, ts(1000 * (i % 60))) for i in range(100)], "element bigint, ts timestamp")
    per_value = count_per_window(df, "ts", "1 minute", ["element"], "hits").collect()
    assert len(per_value) == 100 and {r["hits"] for r in per_value} == {1}
    total = count_per_window(df, "ts", "1 minute", [], "hits").collect()
    assert [r["hits"] for r in total] == [100]


def test_null_times_fall_in_no_window(spark):
    df = spark.createDataFrame([(1, None), (1, ts(0))], "element bigint, ts timestamp")
    assert [r["hits"] for r in count_per_window(df, "ts", "1 minute", ["element"], "hits").collect()] == [1]


def test_window_lag(spark):
    df = spark.createDataFrame([(ts(m),) for m in (0, 1999, 2000, 2500)], "event_ts timestamp")
    got = [r["lag_ms"] for r in window_lag(df, "event_ts", "2 seconds").orderBy("event_ts").collect()]
    assert got == [-1999, 0, -1999, -1499]
