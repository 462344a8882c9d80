"""Candidates for secrets and where they stand."""

from cdcflow.llm import secrets

# Made-up values for the test; none of them is a real key.
KEY = "0123456789abcdef0123456789abcdef"


def found(spark, *texts):
    docs = spark.createDataFrame([(i, t, "a.txt") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    rows = secrets.candidates(docs, "doc_id", "text", "source").orderBy("doc_id", "start").collect()
    for r in rows:
        text, end = texts[r["doc_id"]], r["start"] + len(r["value"])
        assert text[r["start"] : end] == r["value"]
        assert (r["before"], r["after"]) == (text[max(0, r["start"] - secrets.AROUND) : r["start"]], text[end : end + secrets.AROUND])
    return [(r["doc_id"], r["start"], r["value"]) for r in rows]


def test_every_occurrence_has_its_own_place(spark):
    text = f"{KEY}0 é😀 commit {KEY} and token = \"{KEY}\""
    assert found(spark, text, None, "", "no key", KEY) == [
        (0, 0, KEY + "0"),
        (0, text.index(KEY, 5), KEY),
        (0, text.rindex(KEY), KEY),
        (4, 0, KEY),
    ]


def test_assigned_values_of_any_length_and_form(spark):
    """Made-up lines: passwords without a digit, short ones, and keys whose name is not part of the value."""
    lines = {
        "password = hunter2.": "hunter2",
        "DB_PASSWORD='correct horse'": "correct horse",
        '{"api_key": "abcdefghijklmnopqrstuvwx"}': "abcdefghijklmnopqrstuvwx",
        "Authorization: Bearer abc.def-ghi": "abc.def-ghi",
        "url?a=1&token=0123456789abcdefXYZ&b=2": "0123456789abcdefXYZ",
        "sent Zm9vkeyYmFyMTIzNDU2Nzg5MA== today": "Zm9vkeyYmFyMTIzNDU2Nzg5MA==",
    }
    assert [v for _, _, v in found(spark, *lines)] == list(lines.values())
    assert found(spark, "a monkey and a passing test", "key" * 50_000, "key=" * 3) == [(2, 4, "key=key=")]
