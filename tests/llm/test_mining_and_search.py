"""Hard negatives, repeated passages and ranked search against plain Python; all rows are made up for the tests."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkseg.llm import hard_negatives, jobs, lexical_ranking, repeated_text
from tests.sqlcheck import compare, duck


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (129, 65, 131), (0, 5, 3)])
def test_recursive_product_is_exact(shape):
    n, k, m = shape
    draw = np.random.default_rng(1)
    for limit in (300, 2**40):  # the larger ones are no exact doubles, and wrap around alike
        a, b = draw.integers(-limit, limit, (n, k)), draw.integers(-limit, limit, (k, m))
        assert np.array_equal(hard_negatives.multiply(a, b), a @ b)


def plain_hard_negatives(rows, anchors, k):
    out = []
    vectors = {i: ([int(np.floor(256 * x)) for x in v], label) for i, v, label in rows}
    for a in anchors:
        v, label = vectors[a]
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (w, other) in vectors.items() if i != a)
        for p, i, _ in [s for s in scores if s[2] == label][:k]:
            fits = [s for s in scores if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            out += [(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_equal_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)  # several groups of anchors and candidates
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 50)
    monkeypatch.setattr(hard_negatives, "GROUP", 3)
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((600, 40)).round(1)
    vectors[50:90] = vectors[50]  # ties
    rows = [(k, v.tolist()[: 40 if k % 9 else 30], 0 if k < 250 else k % 4) for k, v in enumerate(vectors)]
    odd = [(700, None, 1), (720, [1.0] * 40, None), (740, [None] * 40, 1), (760, [float("nan")] * 40, 1), (None, [1.0] * 40, 1)]
    odd += [(780, [float("inf")] * 40, 1)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, embedding array<double>, label int, rank string")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0, positives=4, negatives=4)
    wanted = plain_hard_negatives(rows, range(0, 600, 20), 4)
    assert sorted(map(tuple, found.collect())) == wanted and len(wanted) > 100
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    one_label = hard_negatives.hard_negatives(table.where("label = 1"), F.col("vec_id") % 20 == 0)
    assert one_label.count() == 0


def plain_removal(rows, window):
    seen, out = set(), {}
    for key in sorted({(i is None, i or 0, t or "") for i, t in rows}):
        words = key[2].encode().split()
        stays = [True] * len(words)
        for s in range(len(words) - window + 1):
            run = tuple(words[s : s + window])
            if run in seen:
                stays[s : s + window] = [False] * window
            seen.add(run)
        out[key] = (" ".join(w.decode() for w, s in zip(words, stays) if s), len(words), stays.count(False))
    return sorted((i is None, i or 0, *out[i is None, i or 0, t or ""]) for i, t in rows)


@pytest.mark.parametrize("window", [2, 5, 20])
def test_repeated_passages_go_from_all_but_the_first_place(spark, window, monkeypatch):
    monkeypatch.setattr(repeated_text, "PART_BYTES", 20_000)  # several parts and buckets
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 30_000)
    draw = random.Random(window)
    words = ["a", "b", "é", "longer-word", "x" * 9, "y" * 200, " ", *(f"w{k}" for k in range(60))]
    passage = " ".join(draw.choices(words, k=2 * window + 3))
    rows = []
    for k in range(400):
        text = draw.choices(words if k % 3 else words[:3], k=draw.randrange(60))
        if k % 2:
            text.insert(draw.randrange(len(text) + 1), passage[draw.randrange(3) :])
        rows.append((k * 7 % 400, draw.choice([" ", "\n", " \t "]).join(text)))
    rows += [(3, None), (9001, None), (9002, ""), (9003, " \n"), (None, passage), (None, None), (5, passage), (5, passage), (5, "a " + passage)]
    rows += [(10_000, "same " * 30_000), (10_001, "one")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part int").repartition(5)
    found = repeated_text.remove_repeats(table, window)
    assert found.columns == ["doc_id", "text", "n_words", "n_removed"]
    assert sorted((r[0] is None, r[0] or 0, *r[1:]) for r in found.collect()) == plain_removal(rows, window)
    assert repeated_text.remove_repeats(table.limit(0), window).count() == 0


def test_ranking_equals_sql(spark, medium):
    statement = (Path(jobs.__file__).parent / "rank_for_benchmark.sql").read_text()
    for folder in (medium, os.path.join(os.path.dirname(medium), "odd")):
        if os.path.isdir(folder):
            assert not compare(jobs.rank_for_benchmark(spark, folder), duck(folder), statement, rel=0)


def test_ranking_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lexical_ranking, "BLOCK", 4)  # several blocks and passes
    monkeypatch.setattr(lexical_ranking, "PASS_TERMS", 2)
    texts = [None, "", "...", "Red ship", "red red SHIP blue", "É ship", "é ship", "red ship", *["ship " * 20_000] * 3, *["blue sea"] * 9]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)] + [(None, "red", 1)], "doc_id long, text string, score int")
    asked = [("a", "red ship!"), ("b", None), ("c", "é"), ("d", "nothing"), ("a", "RED"), (None, "blue")]
    queries = spark.createDataFrame([(*q, 2) for q in asked], "item_id string, text string, doc_id int")
    found = lexical_ranking.rank(docs, queries, k=3, width=2).collect()  # two cells: bounds are far off
    ranks = {}
    for q, rank, doc, score in sorted(found, key=lambda r: (str(r[0]), r[1])):
        ranks.setdefault(q, []).append(doc)
        assert rank == len(ranks[q]) and score > 0
    assert ranks == {"a": [4, 3, 7], "c": [6], None: [4, 11, 12]}
    assert lexical_ranking.rank(docs.limit(0), queries).count() == 0 == lexical_ranking.rank(docs, queries.limit(0)).count()
