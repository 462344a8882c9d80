"""Secrets in text: long tokens and values assigned to secret words, filtered by a random forest trained from labelled findings."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.session import run_dir

AROUND = 32

# Word parts that random strings seldom hold.
WORDS = (
    "test", "example", "sample", "dummy", "fake", "your", "here", "change", "name", "user", "file", "image", "index", "page", "item", "data", "value", "type",
    "string", "number", "version", "release", "build", "commit", "module", "class", "function", "section", "chapter", "table", "figure", "report", "final",
    "ing", "tion", "the", "and", "for", "com", "www", "http", "html",
)
SECRET_WORDS = "key|token|secret|passw|pwd|auth|bearer|credential|api|private"

# Runs of at least 16 letters, digits and + / _ = - with a digit among them.
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{16,}+"
# A name that holds a secret word, and the sign that assigns a value to it. Long
# base64 text that ends in = is no name.
NAME = r"[A-Za-z0-9_.+/-]"
ASSIGNED = (
    rf"(?<!{NAME})(?![A-Za-z0-9+/]{{16,}}+={{1,2}}+(?:[\s\"',;]|$)){NAME}{{0,64}}?(?i:{SECRET_WORDS}){NAME}{{0,64}}+"
    r"[\"']?[ \t]{0,8}+[=:]{1,3}+>?[ \t]{0,8}+(?:(?i:bearer|basic)[ \t]++)?"
)
# Any length and any characters: up to the closing quote, or else to a space or separator.
VALUE = r"(?:\"[^\"\n]++(?=\")|'[^'\n]++(?=')|[^\s\"',;&]*[^\s\"',;&.])"
CANDIDATE = f"{ASSIGNED}{VALUE}|{TOKEN}"

HARMLESS_WORDS = "card|order|isbn|commit|sha|hash|md5|checksum|version|uuid|phone|invoice|file|image"
HARMLESS_PATHS = "test|example|sample|mock|fixture|doc"

FEATURES = ("length", "digits", "upper", "lower", "marks", "transitions", "distinct", "hex", "covered", "secret_before", "harmless_before", "assigned", "quoted", "secret_after", "in_path", "harmless_path")


def candidates(docs: DataFrame, key: str, text: str, path: str) -> DataFrame:
    """Every occurrence of a candidate in each document: key, value, start (from 0), before, after, path.

    Candidates are long tokens with a digit, and whatever is assigned to a
    name that holds a secret word, as in ``password = "..."``. ``before`` and
    ``after`` are the ``AROUND`` characters on either side of the value. A null
    or empty text has no candidates.
    """
    found = docs.select(F.col(key).alias(key), F.col(text).alias("_text"), F.col(path).cast("string").alias("path"))
    found = found.withColumn("_values", F.regexp_extract_all("_text", F.lit(CANDIDATE), F.lit(0))).where(F.size("_values") > 0)
    # From the start of each match to the start of the next: the match and the text up to the next one.
    steps = F.zip_with(F.split("_text", CANDIDATE, -1), F.concat(F.array(F.lit("")), "_values"), lambda gap, v: F.length(gap) + F.length(v))

    # The context is cut before the rows multiply, so that no text is copied.
    def context(v: Column, start: Column) -> Column:
        return F.struct(
            v.alias("value"), start.alias("start"),
            F.substring(F.col("_text"), F.greatest(start + 1 - AROUND, F.lit(1)), F.least(start, F.lit(AROUND))).alias("before"),
            F.substring(F.col("_text"), start + 1 + F.length(v), F.lit(AROUND)).alias("after"),
        )

    # An array of one binds a value that is computed once and used often.
    bound = lambda value, use: F.transform(F.array(value), use)[0]
    starts = bound(steps, lambda s: F.transform("_values", lambda _, k: F.aggregate(F.slice(s, 1, k + 1), F.lit(0), lambda a, n: a + n)))
    # The name before an assigned value belongs to its context.
    value = lambda m: F.regexp_replace(m, F.lit(f"^{ASSIGNED}[\"']?(?=.)"), F.lit(""))
    matches = F.transform(
        F.arrays_zip(F.col("_values").alias("m"), F.transform("_values", value).alias("v"), starts.alias("start")),
        lambda m: context(m["v"], m["start"] + F.length(m["m"]) - F.length(m["v"])),
    )
    return found.select(key, "path", F.explode(matches).alias("c")).select(key, "c.value", "c.start", "c.before", "c.after", "path")


def _share(value: Column, kept: str) -> Column:
    return F.length(F.regexp_replace(value, f"[^{kept}]", "")) / F.greatest(F.length(value), F.lit(1))


def with_features(findings: DataFrame) -> DataFrame:
    """Add ``features``: the value's length, characters, transitions between character classes and share of word parts, and what stands around it."""
    value, before, after, path = (F.coalesce(F.col(c), F.lit("")) for c in ("value", "before", "after", "path"))
    size = F.greatest(F.length(value), F.lit(1))
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "9"), "[a-z]+", "a"), "[B-Z]+|A+", "A"), "A+", "A")
    flag = lambda text, words: F.lower(text).rlike(words).cast("double")
    made = {
        "length": F.length(value), "digits": _share(value, "0-9"), "upper": _share(value, "A-Z"), "lower": _share(value, "a-z"), "marks": _share(value, "+/_=-"),
        "transitions": (F.length(classes) - 1) / size, "distinct": F.size(F.array_distinct(F.split(value, ""))) / size, "hex": _share(value, "0-9a-fA-F"),
        "covered": 1 - F.length(F.regexp_replace(F.lower(value), "|".join(WORDS), "")) / size,
        "secret_before": flag(before, SECRET_WORDS), "harmless_before": flag(before, HARMLESS_WORDS), "assigned": flag(before, r"[=:]\s*[\"']?$"),
        "quoted": flag(before, "[\"']$"), "secret_after": flag(after, SECRET_WORDS), "in_path": flag(before, r"/$|://\S*$"), "harmless_path": flag(path, HARMLESS_PATHS),
    }
    rows = findings.withColumn("_f", F.struct(*[made[f].cast("double").alias(f) for f in FEATURES]))
    return VectorAssembler(inputCols=[f"_f_{f}" for f in FEATURES], outputCol="features").transform(
        rows.withColumns({f"_f_{f}": F.col(f"_f.{f}") for f in FEATURES})
    ).drop("_f", *[f"_f_{f}" for f in FEATURES])


def fit_filter(labelled: DataFrame, trees: int = 20, depth: int = 6) -> RandomForestClassificationModel:
    """Train on labelled findings: value, before, after, path and ``label`` (1 for a secret, 0 for a false alarm)."""
    rows = with_features(labelled.where(F.col("label").isin(0, 1)).withColumn("label", F.col("label").cast("double")))
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, featureSubsetStrategy="sqrt").fit(rows.select("features", "label"))
    # A fitted model holds its session, which cannot be sent to tasks once it has observed a query. A stored one does not.
    stored = run_dir(labelled.sparkSession, "secret_filter")
    model.save(stored)
    return RandomForestClassificationModel.load(stored)


def find_secrets(docs: DataFrame, model: RandomForestClassificationModel, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """Every candidate of every whole text with the forest's ``score`` (0 to 1) and ``is_secret`` (0.5 or more)."""
    scored = model.transform(with_features(candidates(docs, key, text, path)))
    score = vector_to_array("probability")[1]
    return scored.select(key, "value", "start", "before", "after", "path", score.alias("score"), (score >= 0.5).alias("is_secret"))
