"""Near duplicates and lexicon fingerprints against brute force; all texts are made up for the tests."""

import hashlib
import math
import random
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from sparkseg.llm import lexicon_fingerprint, simhash
from sparkseg.llm.components import connected_components

DOCS = "doc_id bigint, text string, fingerprint string, id string"


def texts():
    draw = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for k in range(60):
        base = draw.choices(words, k=draw.choice([3, 80, 400]))
        rows.append(" ".join(base))
        for _ in range(draw.choice([0, 0, 1, 4])):  # copies with one word changed
            changed = list(base)
            changed[draw.randrange(len(changed))] = "new"
            rows.append("  ".join(changed).upper())
    odd = [None, "", " \n", "one", "two words", "é ß 日本 " * 3, "long " * 30_000, rows[0], rows[0]]
    return [(3 * k, t, "kept", "kept") for k, t in enumerate(rows + odd)]


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    group = {i: i for i in prints}
    for _ in prints:
        before = dict(group)
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
        if group == before:
            return group
    return group


def test_near_duplicates_equal_brute_force(spark):
    rows = texts()
    found = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    prints = {r[0]: slow_fingerprint(r[1]) for r in rows}
    groups = slow_groups(prints)
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in found} == {i: (p, groups[i]) for i, p in prints.items()}
    kept = simhash.keep_one(spark.createDataFrame(rows, DOCS))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))
    assert kept.columns == ["doc_id", "text", "fingerprint", "id"]


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGE", 40)
    draw = random.Random(6)
    prints = {draw.getrandbits(64) for _ in range(50)}
    for start in list(prints)[:2]:
        for _ in range(400):  # light edits of edits change few bits, all in one block of the keys
            prints.add(start ^ (1 << draw.randrange(12)) ^ (1 << draw.randrange(12)) ^ (draw.getrandbits(1) << draw.randrange(12)))
    signed = {p - (p >> 63 << 64): p for p in prints}
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    keys = spark.createDataFrame([(1, p) for p in signed], "key long, fingerprint long")
    split = simhash._split_large_keys(keys, 2).groupBy("key").count().collect()
    assert len(split) > 20 and max(r["count"] for r in split) < 100
    groups = slow_groups(signed)
    found = {r["node"]: r["root"] for r in connected_components(simhash.links(table, 2)).collect()}
    assert {n: groups[r] for n, r in found.items()} == {n: g for n, g in groups.items() if n in found}
    assert len({found.get(n, n) for n in signed}) == len(set(groups.values()))


def test_one_of_repeated_rows_stays_and_empty_tables_work(spark):
    twice = spark.createDataFrame([(1, "a b c d", "", ""), (1, "a b c d", "", ""), (None, "x", "", "")], DOCS)
    assert sorted(simhash.keep_one(twice).select("text").toPandas()["text"]) == ["a b c d", "x"]
    assert simhash.near_duplicates(twice.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(1, 200)]
    star = [(1000, k) for k in range(1001, 1400)]
    edges = spark.createDataFrame([*chain, *star, (5000, 5000), (2, 1)], "a long, b long")
    found = connected_components(edges).toPandas()
    roots = found.set_index("node")["root"]
    assert roots.index.is_unique and len(roots) == 200 + 400
    assert roots.loc[range(1, 201)].nunique() == roots.loc[range(1000, 1400)].nunique() == 1
    assert roots.nunique() == 2


def test_edited_texts_and_likeness(spark):
    rows = [(r[0], r[1]) for r in texts()]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    found = {r["doc_id"]: r for r in lexicon_fingerprint.compare_with_edits(docs).collect()}
    assert len(found) == len(rows)
    by_text = {}
    for k, (i, text) in enumerate(rows):
        text, following = text or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i]["n_chars"] == len(text)
        assert 0 <= found[i]["near_edited"] <= 1 and 0 <= found[i]["near_next"] <= 1
        assert by_text.setdefault(text, found[i]["fingerprint"]) == found[i]["fingerprint"]
    assert found[rows[-2][0]]["near_next"] == 1.0  # the last two texts are equal
    assert lexicon_fingerprint.compare_with_edits(docs.limit(0)).count() == 0


def hashed(value, seed=42):
    """XXH64 of a text, or of a list of signed numbers one after the other, as a signed number."""
    for part in value if isinstance(value, list) else [value]:
        data = part.encode() if isinstance(part, str) else part.to_bytes(8, "little", signed=True)
        seed = xxhash.xxh64_intdigest(data, seed)
    return seed - (seed >> 63 << 64)


def lexicon_by_hand(terms):
    """The fingerprint of a text with these terms in the band."""
    terms = sorted({hashed(t) for t in terms})
    level = max(0, math.ceil(math.log(len(terms) / 128, 4)))
    parts = []
    for sparser in (level, level + 1):
        own = [t for t in terms if t % 4**sparser == 0]
        for k in range(32):
            subset = [t for t in own if (t >> 59) % 32 == k]
            parts.append(f"{hashed(subset) % 2**16:04x}" if subset else "----")
    return f"{level}:" + "".join(parts)


def test_the_band_leaves_out_common_terms_and_those_of_one_text(spark):
    draw = random.Random(2)
    words = [f"w{k}" for k in range(3000)]
    sizes = [30, 40, 900, 2500] + [60] * 150
    docs = [[f"only{k}", "common", *draw.sample(words, n)] for k, n in enumerate(sizes)]
    docs.append(["another", *docs[0][1:]])  # differs from the first in words that no other text has
    seen = Counter(t for d in docs for t in set(d))
    table = spark.createDataFrame([(k, " ".join(d)) for k, d in enumerate(docs)], "doc_id long, text string")
    found = {r["id"]: r["fingerprint"] for r in lexicon_fingerprint.fingerprints(table, least_idf=1.0).collect()}
    for k, d in enumerate(docs):
        assert found[k] == lexicon_by_hand([t for t in d if seen[t] > 1 and t != "common"])
    assert found[0] == found[len(docs) - 1]
