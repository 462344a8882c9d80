"""Top-k search, near-duplicate vectors and packing against brute force."""

import numpy as np
import pytest

from cdcflow.llm import components, packing, top_k

VECTORS = "vec_id long, embedding array<float>, label int, n_links string, rank string"
ODD_VECTORS = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 0.0], [0.0, 0.0], [1.0, 0.0, 0.0]]


def table(spark, vectors, labels):
    return spark.createDataFrame([(i, v, l, "x", "y") for i, (v, l) in enumerate(zip(vectors, labels))], VECTORS)


def test_top_k_equals_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(top_k, "VECTORS_PER_BLOCK", 40)
    monkeypatch.setattr(top_k, "QUERIES_PER_BLOCK", 5)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 4)).astype(np.float32)
    x[50:120] = x[50]  # many equal scores
    vectors = top_k.integer_vectors(table(spark, x.tolist() + ODD_VECTORS, [0] * 207), "vec_id", "embedding", 64)
    got = {}
    for r in top_k.top_k(vectors, vectors.where("id % 20 = 0"), 7).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = np.floor(64 * x.astype(float)).astype(int)
    for q in range(0, 200, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(200) if i != q)[:7]
        assert sorted(got[q]) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert set(got) == set(range(0, 200, 20))


def test_top_k_with_few_or_no_vectors(spark):
    vectors = top_k.integer_vectors(table(spark, [[1.0, 1.0], [2.0, 0.0], [0.5, 0.5]], [0, 0, 0]), "vec_id", "embedding", 64)
    assert [(r["vec_id"], r["score"]) for r in top_k.top_k(vectors, vectors.where("id = 0"), 5).orderBy("rank").collect()] == [(1, 8192), (2, 4096)]
    assert top_k.top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_components_of_a_path_a_star_and_odd_edges(spark):
    path = [(i, i + 1) for i in range(40)]
    edges = spark.createDataFrame(path + [(100 + i, 100) for i in range(50)] + [(7, 7), (None, 1), (200, 201), (201, 200)], "a long, b long")
    for edges_per_task in (5, 60, 1000):
        found = components.connected_components(edges.repartition(7), edges_per_task).collect()
        assert len(found) == 93
        assert {r["id"]: r["component"] for r in found} == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(50)} | {200: 200, 201: 200}
    assert components.connected_components(edges.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_compatible_bin():
    """The last piece fits the fullest bin, but its cluster is there; the next bin holds its source."""
    placed = packing.best_fit([70, 60, 50, 30], [0, 1, 2, 1], [0, -1, -1, 0], 100)
    assert [b for b, _ in placed] == [0, 1, 2, 2]
    assert placed[3] == (2, 50)


def test_packing_places_everything_without_conflicts(spark):
    rng = np.random.default_rng(6)
    rows = [(i, int(rng.integers(0, 260)), "hot" if i % 3 else f"s{i % 7}", int(rng.integers(0, 300)), "x") for i in range(600)]
    rows += [(600, None, None, None, "x"), (601, 0, "hot", None, "x"), (601, 0, "hot", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, n long, source string, cluster int, bin string")
    got = packing.pack(docs, "doc_id", "n", "source", "cluster", capacity=100, pieces_per_group=150).toPandas()
    lengths = {r[0]: r[1] or 0 for r in rows}
    assert got.drop_duplicates(["doc_id", "piece"]).groupby("doc_id")["length"].sum().to_dict() == lengths
    clusters = got["doc_id"].map({r[0]: r[3] for r in rows})
    for _, b in got.assign(cluster=clusters).sort_values(["offset", "length"]).groupby("bin"):
        assert (b["offset"].to_numpy() == np.concatenate([[0], b["length"].cumsum()[:-1]])).all()
        assert b["length"].sum() <= 100
        assert not b["cluster"].dropna().duplicated().any()
    assert got["length"].sum() / (100 * got["bin"].nunique()) > 0.85
    assert packing.pack(docs.limit(0), "doc_id", "n", "source", "cluster").count() == 0


def test_near_copies_are_packed_into_different_bins(spark, tmp_path):
    words = [f"w{i}" for i in range(80)]
    texts = [" ".join(words[:-1] + [f"end{i}"]) for i in range(6)] + ["!!", "!!", None]
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    bins = {r["doc_id"]: r["bin"] for r in packing.packing_report(spark, str(tmp_path)).collect()}
    assert len(bins) == len(texts)
    assert len({bins[i] for i in range(6)}) == 6
    assert bins[6] != bins[7]


def test_sketches_tell_near_copies_from_other_texts():
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 5000, 200)) for _ in range(300)]
    near = [" ".join([*t.split()[:100], "other", *t.split()[101:]]) for t in texts]  # about 95 % of the shingles are the same
    raw = [t.encode() for t in [*texts, *near, "A b", "a  B", "", "  "]]
    sketch = packing._sketches(np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw])]))
    agree = lambda a, b: (a == b).any(axis=1)
    assert agree(sketch[:300], sketch[300:600]).all()
    assert not agree(sketch[:299], sketch[1:300]).any()
    assert (sketch[600] == sketch[601]).all() and sketch[600].all() and not sketch[602:].any()
