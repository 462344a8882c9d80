"""Prepare a document corpus for training: filter, deduplicate, mask and pack.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the same columns; the last one returns token ids and the place of
each piece: a bin's pieces in order of offset are one training sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.llm import byte_pair, language_id, near_texts, packing, personal_data, toxicity
from cdcflow.plans.catalog import load
from cdcflow.session import run_dir


def _beside(docs: DataFrame) -> DataFrame:
    """The text, and the row's other columns beside it in a struct, so that no new column can replace one of them."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def _unpacked(docs: DataFrame, like: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``like`` again, some of them changed."""
    return docs.select(*[changed.get(c, F.col("text") if c == "text" else F.col("row").getField(c)).alias(c) for c in like.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model trained from ``labels`` scores as toxic (0.5 or more)."""
    model = toxicity.fit_toxicity(docs, load(spark, sf_dir, "labels"))
    scored = toxicity.score_toxicity(_beside(docs), model, "text")
    scored = scored.where("toxicity < 0.5")
    return _unpacked(scored, docs)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and those without a letter. The others get the predicted one."""
    model = language_id.fit_languages(docs)
    found = language_id.predict_languages(_beside(docs), model).where(F.col("lang_pred") != language_id.UNKNOWN)
    return _unpacked(found, docs, lang=F.col("lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of documents that share 80 % of their runs of five words."""
    groups = near_texts.near_duplicate_texts(docs, width=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of every document in bins of 16,384; each row holds the ids of one piece."""
    return packing.pack_sequences(docs, byte_pair.read_vocabulary(byte_pair.default_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared work folder and read again."""
    docs, folder = load(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
