"""One function per job, each ``(spark, folder_of_tables) -> DataFrame``.

Held-out rows, which no job learns from, are those whose CRC-32 of the id as
text leaves 1 when divided by 3, or 0 when divided by 5 for the quality classifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.llm import classifier, clustering, infill, language, line_templates, mixing, near_duplicates, packing, quality, secrets, toxicity, vector_search
from metricfold.llm.workspace import sampled
from metricfold.tables import read_table


def held_out(doc_id: str = "doc_id", folds: int = 3, fold: int = 1) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, each: bool = True) -> DataFrame:
    """``text`` and ``label`` of about ``rows`` documents of each label, or of all labels in their own shares.

    Labels are sampled before the join, so a table of bounded size is sent to the
    documents and their texts stay in place.
    """
    picked = sampled(labels.where(F.col(label).isNotNull()), F.col(label) if each else F.lit(0), F.col("doc_id"), rows).select("doc_id", label)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", label)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = language.learn_languages(docs.where(~held_out()), doc_id="doc_id")
    found = docs.select("doc_id", held_out().alias("held_out"), language.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.coverage")


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by 85 % similarity of their four-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, sf_dir, "documents"), width=4, percent=85).select("doc_id", "n_shingles", "component_id")


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of all documents' token pieces in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, sf_dir, "documents"), packing.read_ranks(), keep_ids=False)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and all spans."""
    found = secrets.find_secrets(read_table(spark, sf_dir, "documents"))
    counts = [secrets.count_of(F.col("alone"), p.kind).alias(f"n_{p.kind}") for p in secrets.ALONE]
    return found.select("doc_id", *counts, F.sha2(secrets.listed(F.col("alone")), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs its sources 5, 2, 1 in turn."""
    taken = mixing.mix(read_table(spark, sf_dir, "documents"))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return vector_search.top_k(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of documents that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    model = toxicity.learn_toxicity(labelled_texts(docs, labels, "toxic", 6000))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and a verdict for every document; the line model learns from the quality labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = quality.learn_lines(labelled_texts(docs, read_table(spark, sf_dir, "labels"), "quality", 1500))
    return docs.select("doc_id", quality.quality(F.col("text"), model).alias("q")).select("doc_id", "q.*")


def document_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    cleaned = line_templates.drop_recurring_lines(read_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "dropped_lines", "text")


def document_infill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document rewritten for fill-in-the-middle training, and digests of the output and of the text read back from it."""
    rewritten = infill.fill_in_middle(read_table(spark, sf_dir, "documents"))
    digests = [F.sha2(text, 256).alias(name) for name, text in (("output_sha256", F.col("output")), ("restored_sha256", infill.restored(F.col("output"), F.col("form"))))]
    return rewritten.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of documents that are not held out."""
    docs, out = read_table(spark, sf_dir, "documents"), held_out(folds=5, fold=0)
    model = classifier.learn_quality(labelled_texts(docs, read_table(spark, sf_dir, "labels").where(~out), "quality", 12_000, each=False))
    scored = docs.select("doc_id", out.alias("held_out"), classifier.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding, with the distances summed over its cluster and over all, and its centroid's digest."""
    found, centroids = clustering.cluster_vectors(read_table(spark, sf_dir, "embeddings"))
    sums = {r["cluster"]: r["sum(distance)"] for r in found.groupBy("cluster").sum("distance").collect()}  # a row per cluster
    rows = [(i, sums[i], sum(sums.values()), ",".join(map(str, c))) for i, c in enumerate(centroids.tolist()) if i in sums]
    inertia = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid string")
    return found.join(F.broadcast(inertia), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
