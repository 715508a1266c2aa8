"""Neighbour search against brute force, and the pipeline from documents to sequences."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from sparkseg.llm import neighbours


def test_neighbours_reach_most_of_the_nearest(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((20, 16))
    vectors = centres[draw.integers(0, 20, 6000)] + 0.4 * draw.standard_normal((6000, 16))
    vectors[100:140] = vectors[100]  # copies tie, and smaller ids win
    rows = [(k, v.tolist(), "clash") for k, v in enumerate(vectors)]
    odd = [(7000, None, ""), (7020, [0.0] * 16, ""), (7040, [float("nan")] * 16, ""), (7060, [None] * 16, ""), (7080, [1.0], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank string")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=20, block_rows=500).toPandas()
    queries = range(0, 6000, 20)
    assert sorted(found["query_id"].unique()) == list(queries)
    hits = 0
    for q, own in found.groupby("query_id"):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.allclose(own["score"], scores[own["vec_id"]]) and q not in set(own["vec_id"])
        hits += (own["score"] >= np.sort(scores)[-20] - 1e-9).sum()
    assert hits / (20 * len(queries)) >= 0.9
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def recall(table, vectors, queries, **how):
    """The share of the 20 nearest that is found, for each query."""
    found = neighbours.nearest(table, F.col("vec_id").isin(queries), k=20, **how).toPandas().groupby("query_id")["score"]
    shares = []
    for q in queries:
        scores = np.delete(vectors @ vectors[q], q)
        shares.append((found.get_group(q) >= np.sort(scores)[-20] - 1e-9).sum() / 20)
    return np.mean(shares)


def test_isolated_vectors_find_their_neighbours(spark):
    """Most vectors lie in tight groups, which must not narrow the search of the others."""
    draw = np.random.default_rng(5)
    groups = np.repeat(draw.standard_normal((950, 32)), 40, axis=0)
    vectors = np.concatenate([groups + 0.1 * draw.standard_normal(groups.shape), draw.standard_normal((2000, 32))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert recall(table, vectors, list(range(0, 38000, 1000))) >= 0.9
    assert recall(table, vectors, list(range(38000, 40000, 20))) >= 0.9


def test_small_tables_give_every_candidate(spark):
    vectors = np.random.default_rng(1).standard_normal((15, 8))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") < 3, k=20).groupBy("query_id").count().collect()
    assert sorted(map(tuple, found)) == [(0, 14), (1, 14), (2, 14)]


def test_each_stage_takes_effect(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    junk = spark.createDataFrame([(10**9, "12 34 !!", None, "src0", 8)], docs.schema)
    copies = docs.limit(50).withColumn("doc_id", F.col("doc_id") + 10**8)
    before = docs.union(junk).union(copies)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, medium).cache()
        assert after.columns == docs.columns and after.count() > 0
        if stage is corpus_pipeline.keep_known_languages:
            assert after.count() == before.count() - 1
        elif stage is corpus_pipeline.drop_near_duplicates:
            assert after.count() <= docs.count() and after.where(f"doc_id >= {10**8}").count() == 0
        elif stage is corpus_pipeline.mask_personal_data:
            assert after.where(F.col("text").rlike(r"@mail\d")).count() == 0 and after.where("text like '%[EMAIL]%'").count() > 0
        before = after
    assert corpus_pipeline.pack_sequences(spark, before, medium).count() >= before.count()


def test_documents_in_unknown_languages_go(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    texts = [
        "Город стоит на берегу реки, и каждое утро жители идут на рынок, чтобы купить хлеб, фрукты и свежую рыбу.",
        "La città si trova sulla riva del fiume e ogni mattina gli abitanti vanno al mercato per comprare il pane e la frutta.",
        "The city lies on the bank of the river and every morning the people go to the market to buy bread and fruit.",
    ]
    added = spark.createDataFrame([(10**9 + k, t, None, "src0", len(t)) for k, t in enumerate(texts)], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(added), medium).cache()
    assert kept.where(f"doc_id < {10**9}").count() == docs.where(F.col("text").rlike(r"\p{L}")).count()
    assert [tuple(r) for r in kept.where(f"doc_id >= {10**9}").select("doc_id", "lang").collect()] == [(10**9 + 2, "en")]


def test_languages_with_letters_outside_the_vocabulary_stay(spark):
    rows = [("the end of the day " * 9, "en")] * 9 + [("这座城市位于河边每天早上居民都去市场买面包水果和新鲜的鱼", "zh")] * 9
    docs = spark.createDataFrame([(k, t, lang, "s", len(t)) for k, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == len(rows)


def test_stages_on_odd_tables(spark, medium):
    """Columns with clashing names stay as they are, repeated and null rows and empty tables pass."""
    names = ["_id", "_check", "id", "check", "copies", "number", "doc", "score"]
    docs = spark.read.parquet(f"{medium}/documents.parquet").limit(80)
    wide = docs.select("*", *(F.lit(k).alias(name) for k, name in enumerate(names)))
    odd = wide.limit(5).withColumn("text", F.lit(None).cast("string")).withColumn("doc_id", F.lit(None).cast("long"))
    before = wide.union(wide.limit(9)).union(odd)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, medium).cache()
        assert after.columns == wide.columns and after.count() > 0
        assert after.select(*names).distinct().collect() == [tuple(range(len(names)))]
        assert stage(spark, before.limit(0), medium).count() == 0
        before = after
    assert corpus_pipeline.pack_sequences(spark, before, medium).count() >= before.count()
