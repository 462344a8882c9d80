"""The n-gram join against comparing all pairs of sets; the secret filter; the pipeline."""

import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cdcflow.llm import byte_pair, near_texts, packing, secrets

from .test_text_models import ODD_TEXTS


def all_pairs(texts, width, percent):
    """(set sizes, smallest row that links reach) by definition."""
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(low)) for t in texts]
    sets = [{tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set() for w in words]
    links = [(i, j) for i, j in combinations(range(len(sets)), 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    root = list(range(len(sets)))
    for _ in range(30):
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    return [len(s) for s in sets], root


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_join_equals_comparing_all_pairs(spark, width, percent):
    rng = np.random.default_rng(8)
    vocabulary = ["".join(rng.choice(list("abcdeé"), 4)) for _ in range(500)]
    texts = []
    for _ in range(12):  # groups of copies with a few words changed
        origin = list(rng.choice(vocabulary, int(rng.integers(3, 160))))
        for _ in range(int(rng.integers(2, 25))):
            copy = list(origin)
            for _ in range(int(rng.integers(0, 8))):
                copy[int(rng.integers(0, len(copy)))] = str(rng.choice(vocabulary))
            texts.append(" ".join(copy))
    texts += ODD_TEXTS + ODD_TEXTS + ["One TWO", "one\ttwo ", "one two three four", "É b c d", "é b c d"]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n int, component_id string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_texts.near_duplicate_texts(docs, width=width, percent=percent).collect()}
    sizes, root = all_pairs(texts, width, percent)
    assert [got[i] for i in range(len(texts))] == list(zip(sizes, root))


def test_a_phrase_of_many_texts_brings_no_others_together(spark):
    rng = np.random.default_rng(3)
    phrase = "all rights reserved by the owners of this page"
    texts = [" ".join([phrase, *map(str, rng.integers(0, 10**9, 60))]) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    common = near_texts.common_shingles(docs, 4)
    assert common.tolist() == near_texts.shingles(phrase, 4).tolist()
    heads = near_texts._profiles(4, 85, common)(texts)[3].to_pylist()
    assert len({h for head in heads for h in head}) == sum(map(len, heads)) > 40


def test_common_part_of_a_family_comes_last(spark):
    """Texts that share 60 % of their words, but are no near copies, do not meet in their prefixes."""
    rng = np.random.default_rng(4)
    shared, phrase = list(map(str, rng.integers(0, 10**9, 90))), "all rights reserved by the owners of this page"
    family = [" ".join([*shared, phrase, *map(str, rng.integers(0, 10**9, 60))]) for _ in range(3)]
    others = [" ".join([phrase, *map(str, rng.integers(0, 10**9, 60))]) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(family + others)), "id long, text string")
    common = near_texts.common_shingles(docs, 4)
    assert set(common[-6:].tolist()) == set(near_texts.shingles(phrase, 4).tolist())
    heads = near_texts._profiles(4, 85, common)(family)[3].to_pylist()
    assert len({h for head in heads for h in head}) == sum(map(len, heads)) > 60


def test_secret_filter_tells_keys_from_other_long_tokens(spark):
    """All keys and tokens here are random text made for the test."""
    spark.range(1).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()  # sessions that observed a query can still use the filter
    rng = np.random.default_rng(9)
    draw = lambda letters, n: "".join(rng.choice(list(letters), n))
    rows = []
    for i in range(300):
        value, before, label = [
            (draw("0123456789abcdef", 40), 'the token = "', 1),
            (draw("0123456789", 16), "paid by card ", 0),
            ("final-report-version-" + draw("0123456789", 2), "see file ", 0),
        ][i % 3]
        rows.append((i, f"words {before}{value} and more", value, before, label))
    table = spark.createDataFrame(rows, "doc_id long, text string, value string, before string, label int").selectExpr("*", "' and' after", "'src/main' source", "'src/main' path")
    model = secrets.fit_filter(table.where("doc_id < 150"))
    got = secrets.find_secrets(table.where("doc_id >= 150"), model)
    assert got.count() == 150
    assert got.join(table.select("doc_id", "label"), "doc_id").where("is_secret <> (label = 1)").count() == 0
    odd = spark.createDataFrame([(i, t, None) for i, t in enumerate(t for t in ODD_TEXTS)], "doc_id long, text string, source string")
    assert [r["value"] for r in secrets.find_secrets(odd, model).collect()] == ["9" * 200_000]
    assert secrets.find_secrets(odd.limit(0), model).count() == 0


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline

    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "doc_id toxicity", "'mine' lang_pred")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        path = corpus_pipeline.run_dir(spark, "test")
        kept.write.parquet(path)
        before, docs = docs.count(), spark.read.parquet(path)
        assert 0.8 * before < docs.count() <= before, name
    assert docs.where("text rlike '[a-z]@[a-z0-9]+[.]'").count() == 0
    assert docs.where("toxicity = doc_id and lang_pred = 'mine'").count() == docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).toPandas()
    encode = byte_pair.encoding(byte_pair.read_vocabulary(byte_pair.default_tokenizer())).encode
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    found = {i: np.concatenate(list(g["ids"])).tolist() for i, g in packed.sort_values("piece").groupby("doc_id")}
    assert found == {i: encode(t, allowed_special="all") for i, t in texts.items()}
    for _, sequence in packed.sort_values(["offset", "length"]).groupby("bin"):  # the pieces of a bin follow each other without gaps
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= packing.CAPACITY
