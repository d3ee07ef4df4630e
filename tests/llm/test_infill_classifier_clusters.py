"""Fill-in-the-middle, the quality classifier and centroid clustering on small made-up rows, against plain Python versions."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metricfold.llm import classifier, clustering, infill

UNITS = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def plain_infill(doc_id, text):
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    units = re.findall(UNITS, text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_infill_matches_plain_version(spark):
    rng = np.random.default_rng(2)
    long = " ".join("x" * int(k) for k in rng.integers(1, 40, 30_000))
    odd = ["", None, "one", "  ", " a", "a ", "é ü\n\n漢字 x\x1cy ", "has <P> inside", "a< P>", long, "a " + "b" * 200_000 + " c d", "\U0001f600 " * 50]
    rows = [(i, t, "n", "id") for i, t in enumerate(odd * 12)] + [(None, "no id here", "n", "id")] * 2
    got = infill.fill_in_middle(spark.createDataFrame(rows, "doc_id bigint, text string, form string, id string"))
    back = got.select("*", infill.restored(F.col("output"), F.col("form")).alias("back")).collect()
    order = lambda r: (r[0] is None, r[0] or 0)
    assert [tuple(r)[:6] for r in sorted(back, key=order)] == [(i, *plain_infill(i, t or "")) for i, t, _, _ in rows]
    assert {r["form"] for r in back} == {"plain", "spm", "psm"}
    texts = {i: t or "" for i, t, _, _ in rows}
    assert all(r["back"] == texts[r["doc_id"]] for r in back)
    assert infill.fill_in_middle(got.limit(0).select("doc_id", F.col("output").alias("text"))).count() == 0


def test_rank_index_is_exact_within_its_bound():
    rng = np.random.default_rng(4)
    for steps in (rng.integers(1, 9, 5000), np.where(rng.random(5000) < 0.01, 10_000, 1), np.ones(1, int), np.ones(2, int)):
        positions = np.cumsum(steps)
        index = infill.RankIndex.fit(positions, np.array([0]), bound=20)
        assert (index.positions(np.arange(len(positions))) == positions).all()
        assert np.abs(index.residuals).max() <= 20 and len(index.first) <= len(positions)


def quality_rows(rng, count):
    """Made-up texts: label 1 is prose, label 0 has symbols after its words or one word over and over."""
    words = "river stone walks under morning light with quiet hands over field near house".split()
    rows = []
    for i in range(count):
        text = " ".join(rng.choice(words, rng.integers(15, 90))) + "."
        if i % 4 == 0:
            text = re.sub(" ", " ### " if i % 8 else "%%% ", text)
        elif i % 4 == 1 and i % 3 == 0:
            text = "stone " * int(rng.integers(20, 60))
        else:
            rows.append((text, 1))
            continue
        rows.append((text, 0))
    return rows


def test_quality_classifier_on_held_out_texts(spark):
    rng = np.random.default_rng(6)
    seen = [*quality_rows(rng, 300), (None, 1), ("text", None)]
    model = classifier.learn_quality(spark.createDataFrame(seen, "text string, quality int"))
    fresh = spark.createDataFrame(quality_rows(rng, 200), "text string, quality int")
    got = fresh.select("quality", classifier.quality_score(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r["s"] >= 0.3) == (r["quality"] == 1) for r in got]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), (" \n",), ("a " * 300_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(classifier.quality_score(F.col("text"), model)).collect())
    alone = classifier.learn_quality(spark.createDataFrame([("a", 1)], "text string, quality int"))
    assert odd.select(classifier.quality_score(F.col("text"), alone)).distinct().collect() == [(1.0,)]
    assert classifier.learn_quality(fresh.limit(0)) == 0.5


def test_discriminant_equals_normal_densities():
    rng = np.random.default_rng(7)
    x, label = rng.normal(size=(200, 3)), np.arange(200) % 4 // 3
    x[label == 1] = x[label == 1] * [1, 3, 0.5] + 1
    model = classifier.Discriminant.fit(x, label, 0.2)
    density = []
    for k in (0, 1):
        own = x[label == k]
        cov = 0.8 * np.cov(own.T, bias=True) + 0.2 * np.diag(x.var(axis=0) + 1e-6)
        apart = x - own.mean(axis=0)
        density.append(len(own) * np.exp(-0.5 * np.einsum("ni,ij,nj->n", apart, np.linalg.inv(cov), apart)) / np.sqrt(np.linalg.det(cov)))
    assert np.allclose(model.scores(x), density[1] / (density[0] + density[1]))


def test_statistics_do_not_depend_on_neighbours():
    texts = ["a a b\nb", None, "", "b b b b 1 % X.", "é é"]
    together = classifier.statistics(pa.array(texts, pa.string()))
    assert np.allclose(together, np.concatenate([classifier.statistics(pa.array([t], pa.string())) for t in texts]))


def plain_clusters(ids, x, clusters, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    centroids = [list(map(int, x[i])) for i in order[:clusters]]

    def assign():
        found = []
        for v in x:
            d = [sum((int(a) - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found.append((d.index(min(d)), min(d)))
        return found

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [v for v, (c, _) in zip(x, found) if c == k]
            if own:
                centroids[k] = [sum(map(int, column)) // len(own) for column in zip(*own)]
    return assign(), centroids


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_clusters_match_plain_version(spark, spread):
    rng = np.random.default_rng(8)
    vectors = np.round(rng.choice([-1, 0, 1], (6, 4))[rng.integers(0, 6, 240)] + spread * rng.normal(size=(240, 4)), 2)
    vectors[50:120] = vectors[50]  # one vector that many rows share
    rows = [(i, [float(a) for a in v], 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [], 1), (902, [1.0, None, 0.0, 0.0], 1), (903, [float("nan")] * 4, 1), (904, [float("inf")] * 4, 1), (905, [1.0] * 5, 1), (906, [1e30] * 4, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, x int")
    got, centroids = clustering.cluster_vectors(table, width=4, clusters=7, rounds=3, pivots=3)
    found, means = plain_clusters(range(240), np.floor(vectors * 256).astype(int), 7, 3)
    assert sorted(map(tuple, got.collect())) == [(i, *f) for i, f in enumerate(found)]
    assert centroids.tolist() == means


def test_clusters_of_small_tables(spark):
    schema = "vec_id bigint, embedding array<float>"
    got, centroids = clustering.cluster_vectors(spark.createDataFrame([], schema), width=2)
    assert got.count() == 0 and len(centroids) == 0
    got, centroids = clustering.cluster_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (2, [1.0, 2.0])], schema), width=2)
    assert {r["distance"] for r in got.collect()} == {0} and len(centroids) == 3
