"""Language, personal data, toxicity, token counts, packing, mixing and main text; all texts are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkseg.llm import jobs, language, main_text, mixing, packing, personal_data, token_counts, toxicity

ODD = [None, "", "  ", "!!! 123", "<|endoftext|> a", "² x½y ΣΑΣ é", "don't I'LL __a__\x1c", "x" * 50_000, "the end " * 20_000, "日本語 text"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(k, t, None if k % 3 else "en", None if k % 2 else "s", "clash") for k, t in enumerate([*ODD, ODD[4]])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")


def test_languages_of_held_out_documents(spark, medium):
    found = jobs.identify_language(spark, medium).join(spark.read.parquet(f"{medium}/documents.parquet"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_word_probability_sums_all_segmentations():
    pieces = ["▁a", "a", "b", "ab", "▁ab", "ba"]
    chances = np.array([[0.1], [0.2], [0.3], [0.05], [0.07], [0.11], [1e-7]])
    model = language.LanguageModel(("x",), language.PieceTree.of(pieces), chances)

    def total(rest):
        known = dict(zip(pieces, chances[:, 0]))
        return sum((known.get(rest[:n], 1e-7 if n == 1 else 0) * total(rest[n:]) for n in range(1, len(rest) + 1)), 0.0) if rest else 1.0

    words = ["a", "ab", "aba", "abba", "zab"]
    assert np.allclose(np.exp(language.word_log_probabilities(words, model))[:, 0], [total("▁" + w) for w in words])


def test_languages_of_odd_texts(spark, odd):
    model = language.fit(odd.where("lang is not null"), ["▁the", "the", "x", "e", "n", "d"])
    found = [r["lang_pred"] for r in language.identify(odd, model).orderBy("doc_id").collect()]
    assert found[:4] == ["und"] * 4 and set(found[4:]) == {"en"}
    nothing = language.fit(odd.limit(0), ["a"])
    assert {r["lang_pred"] for r in language.identify(odd, nothing).collect()} == {"und"}


def test_fixed_forms_equal_plain_patterns():
    forms = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, found):
        digits = re.sub(r"\D", "", found)
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    draw = random.Random(4)
    parts = ["1", "45", "255", "256", ".", ".", "@", "a", "-", " ", "+", "(", ")", "x.y", "4111111111111111", "\n", "é"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 25)))
        want = [
            personal_data.Span(m.start(), kind, m.end())
            for kind, form in forms.items()
            for m in re.finditer(form, text)
            if valid(kind, m[0])
        ]
        assert personal_data.fixed_spans(text) == sorted(want, key=lambda s: (s.start, list(forms).index(s.kind)))


def test_weak_labelers_decide_loose_candidates(spark):
    rows = ["call me, phone 555 123 4567 now"] * 20 + ["order part 555 123 4567"] * 20 + ["mail bob [at] example [dot] com", None, ""]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(rows)], "doc_id long, text string")
    classifier = personal_data.fit(docs)
    found = [r["spans"] for r in personal_data.find(docs, classifier).orderBy("doc_id").collect()]
    assert found[0] == "phone:15:27" and found[20] == "" and found[40].startswith("email:5:") and found[41:] == ["", ""]
    masked = [r["text"] for r in personal_data.mask(docs, classifier).orderBy("doc_id").collect()]
    assert masked[0] == "call me, phone [PHONE] now" and masked[20] == rows[20] and masked[41:] == [None, ""]


def test_toxicity_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    found = jobs.score_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    right = found.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).collect()
    assert dict(map(tuple, right))[1] > 0.85 and dict(map(tuple, right))[0] > 0.97


def test_clauses_rather_than_words(spark, odd):
    model = toxicity.ToxicityModel(toxicity._start_symbols(), frozenset())
    read = toxicity.Reader(model)
    places = dict(zip(toxicity.FEATURES, range(len(toxicity.FEATURES))))
    for text, matched in (("you idiot", "direct insults"), ("he is not stupid", "denied"), ("she said idiot", "reported"), ("such trash", "plain insults")):
        assert toxicity.clause_features(text, read)[places[matched]] > 0, text
    assert toxicity.clause_features("kill the process", read).sum() == 0
    scored = toxicity.score(odd, toxicity.fit(odd, odd.selectExpr("doc_id", "null as toxic"))).collect()
    assert len(scored) == odd.count() and all(0 <= r["score"] <= 1 for r in scored)


@pytest.mark.parametrize(
    ("text", "matched"),
    [
        ("you are not clever, you idiot", "direct insults"),
        ("not clever you idiot", "direct insults"),
        ("he said hello, you idiot", "direct insults"),
        ("you idiot did not listen", "direct insults"),
        ("I do not think you are stupid", "denied"),
        ("I will not hurt you", "denied"),
        ("he said, you are an idiot", "reported"),
        ("you idiot, she said", "reported"),
        ("we will hurt you", "threats"),
    ],
)
def test_negation_and_reports_reach_only_what_they_govern(text, matched):
    read = toxicity.Reader(toxicity.ToxicityModel(toxicity._start_symbols(), frozenset()))
    found = dict(zip(toxicity.FEATURES, toxicity.clause_features(text, read)))
    kinds = {"plain insults", "direct insults", "denied", "reported"}
    assert {k for k in kinds if found[k]} == {"direct insults" if matched == "threats" else matched} and found[matched]


def test_token_counts_equal_whole_encodings(spark, odd):
    from tokenizers import Tokenizer

    file = jobs.tokenizer_file(jobs.BYTE_TOKENS)
    whole, encoder = Tokenizer.from_file(file), token_counts.ByteEncoder(file)
    draw = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "é", "日本", "<|endoftext|>", "'s", "12", "!!", " foo", "\t"]
    for _ in range(1000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 120)))
        assert token_counts.count_tokens(text, encoder, chunk=20, overlap=5) == len(whole.encode(text, add_special_tokens=False).ids)
    for r in token_counts.token_counts(odd, file).join(odd, "doc_id").collect():
        n = len(whole.encode(r["text"] or "", add_special_tokens=False).ids)
        assert (r["n_tokens"], r["over_limit"], r["n_bytes"]) == (n, n > 512, len((r["text"] or "").encode()))


def test_packed_pieces_give_back_each_document(spark, odd):
    from tokenizers import Tokenizer

    file = jobs.tokenizer_file(jobs.WORD_TOKENS)
    whole = Tokenizer.from_file(file)
    packed = packing.pack(odd, file, longest=1024).toPandas()
    assert packed["sequence_id"].is_unique and (packed["offset"] == 0).all()
    assert all(n <= 1024 and n & (n - 1) == 0 and len(i) == 4 * n for n, i in zip(packed["length"], packed["ids"]))
    for r in odd.collect():
        ids = np.array([*whole.encode(r["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        own = packed[packed["doc_id"] == r["doc_id"]].sort_values("start")
        assert b"".join(own["ids"]) == ids.tobytes() and set(own["doc_tokens"]) == {len(ids)}
    assert packing.pack(odd.limit(0), file).count() == 0


def test_packed_ids_equal_the_tokenizers():
    encoder = packing.WordEncoder(jobs.tokenizer_file(jobs.WORD_TOKENS))
    draw = random.Random(4)
    letters = [*"abDEé'’._-!?09 \t\n\x00\x07\x1b\x1c\x1f\x7f\x85\xa0", "\u2028", "\u200b", "İ", "ſ", "Σ", "ß", "²", "½", "Ⅷ", "日", "😀", "'s", "'LL", "<|", "the "]
    texts = ["".join(draw.choices(letters, k=draw.randrange(1, 14))) for _ in range(20_000)]
    wanted = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    wrong = [t for t, own, w in zip(texts, encoder.encode(pa.array(texts)), wanted) if own.tolist() != w.ids]
    assert not wrong, wrong[:5]


def test_mix_meets_targets(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    found = mixing.mix(docs, block_rows=50).toPandas().merge(docs.select("doc_id", "source", "text").toPandas(), on="doc_id")
    assert found["size"].tolist() == [len(re.findall(r"[^\x20\x09-\x0D]+", t)) for t in found["text"]]
    assert (found["taken"] <= 2 * found["size"]).all()
    # the definition of the targets, step by step
    sizes = found.groupby("source")["size"].sum().sort_index()
    weight = np.resize([3.0, 1.0, 2.0], len(sizes))
    full, target = np.zeros(len(sizes), bool), np.zeros(len(sizes))
    while True:
        rest = 1.5 * sizes.sum() - 2 * sizes[full].sum()
        target = np.where(full, 2 * sizes, rest * weight / weight[~full].sum())
        if not (over := target > 2 * sizes + 1e-6).any():
            break
        full |= over
    got = found.groupby("source").agg(target=("target", "first"), taken=("taken", "sum")).sort_index()
    assert np.allclose(got["target"], target)
    assert (abs(got["taken"] - got["target"]) <= 0.01 * got["target"]).all()
    again = mixing.mix(docs.repartition(7), block_rows=50).toPandas().merge(found, on="doc_id")
    assert (again["taken_x"] == again["taken_y"]).all()


def test_mix_of_odd_rows(spark, odd):
    found = mixing.mix(odd.union(odd.limit(3))).toPandas()
    assert len(found) == odd.count() + 3 and (found["taken"] <= 2 * found["size"]).all()
    assert mixing.mix(odd.limit(0)).count() == 0
    assert mixing.mixed_documents(odd).columns == odd.columns


def test_main_text(spark):
    page = (
        "<html><head><title>t</title></head><body><header>Site</header><nav><li>Menu</li></nav><div class='cookie-notice'>Ok?</div>"
        "<div class=story><h1>Title {0} &amp; more</h1><p><b>First  part {0}<br>goes\non<p>Second {0}</p><p>Read more on this site</p></div>"
        "<aside>Side {0}</aside><section id=comments><p>I disagree {0}</p></section><form>Name</form><script>var a='<p>';</script><footer>End {0}</footer>"
    )
    rows = [(k, "https://a.example/x", page.format(f"n{k}"), "clash") for k in range(10)]
    rows += [(20, "https://b.example/", page.format("alone"), ""), (21, None, None, ""), (22, "x", "", ""), (23, "x", "plain &lt;text", ""), (24, "x", "<div" * 5000, "")]
    found = {r["page_id"]: r for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert found[3]["text"] == "Title n3 & more\nFirst part n3 goes on\nSecond n3"  # the line that all pages share is left out
    assert found[20]["text"].startswith("Title alone & more\nFirst part alone goes on\nSecond alone")
    assert [found[k]["text"] for k in (21, 22, 23)] == ["", "", "plain <text"]
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())


def test_articles_outside_the_main_container(spark):
    page = "<body><article><h1>Title {0}</h1><p>Lead {0}</p><div class=body><p>{1}</p></div>{2}</article><p>All rights reserved</p></body>"
    more = "".join(f"<section><h2>Part {k}</h2><p>Section {k}</p></section>" for k in range(9))
    rows = [(k, "https://a.example/", page.format(k, f"long text {k} " * 50, more if k == 7 else "")) for k in range(10)]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for r in found:
        k = r["page_id"]
        sections = [line for n in range(9) for line in (f"Part {n}", f"Section {n}")] if k == 7 else []
        assert r["text"].split("\n") == [f"Title {k}", f"Lead {k}", " ".join([f"long text {k}"] * 50), *sections]


@pytest.mark.parametrize(
    "html",
    [
        "<div><p class=notice>Note<p>Article</div>",
        "<div><p class=notice>Note<hr>Article</div>",
        "<ul><li class=share>Share<li>Article</ul>",
        "<ul><li class=share><p>Share<li>Article</ul>",
        "<div><ul><li class=share>Share</ul>Article</div>",
        "<div><section><span class=ad>Buy</section><p>Article</div>",
        "<dl><dt class=ad>Buy<dd>Article</dl>",
        "<table><tr class=ad><td>Buy<td>now<tr><td>Article</table>",
        "<table><tr><td class=ad><div>Buy</div></p></section>now<td>Article</table>",
        "<html><head><title>t</title><body><p>Article",
        "<head><title>t</title><p>Article",
        "<title>t</title>Article",
        "<head><meta charset=utf-8>Article",
        "<aside><p>Side<p>more</aside><p>Article",
        "<aside><div>Side<aside>more</aside>still</div></aside>Article",
    ],
)
def test_left_out_parts_without_end_tags(html):
    assert [text for _, text in main_text.Page(html).blocks] == ["Article"]


@pytest.mark.parametrize(
    "html",
    [
        "<main class=has-sidebar><p>Article</main>",
        "<article class='post share-enabled'><p>Article</article>",
        "<div class='page sidebar'><div class=sidebar>Side</div><main><p>Article</main></div>",
        "<div class=comments-open><p>Article</div><div class=comments>I disagree</div>",
    ],
)
def test_names_of_elements_around_the_article(html):
    assert [text for _, text in main_text.Page(html).blocks] == ["Article"]


def test_deep_and_long_pages(spark):
    cells = "".join(f"<tr class={'ab'[k % 2]}><td>Row {k}<td>x" for k in range(20_000))
    numbered = "".join(f"<tr id=r{k} class=r{k}><td>Row {k}" for k in range(5_000))
    pages = {"deep": "<div>" * 5000 + "<p>Article" + "</div>" * 5000, "long": f"<table>{cells}</table>", "numbered": f"<table>{numbered}</table>"}
    assert len(main_text.Page(pages["long"]).nodes) < 10
    rows = [(k, f"https://{k}.example/", html) for k, html in pages.items()] + [("short", f"https://{k}.example/", "<p>Text") for k in pages]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()
    texts = {r["page_id"]: r["text"].split("\n") for r in found}
    assert texts["deep"] == ["Article"] and texts["numbered"] == [f"Row {k}" for k in range(5_000)]
    assert texts["long"] == [t for k in range(20_000) for t in (f"Row {k}", "x")]
    assert main_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_alignment_matches_as_many_nodes_as_possible():
    def most(a, b):  # the definition, for lists of (label, children)
        if not a or not b:
            return 0
        both = 1 + most(a[0][1], b[0][1]) + most(a[1:], b[1:]) if a[0][0] == b[0][0] else 0
        return max(both, most(a[1:], b), most(a, b[1:]))

    def tree(draw, depth):
        return [(draw.choice("ab"), tree(draw, depth - 1)) for _ in range(draw.randrange(4))] if depth else []

    def skeleton(nodes, depth=0):
        return [w for label, inner in nodes for w in (f"{depth}:{label}", *skeleton(inner, depth + 1))]

    draw = random.Random(2)
    for _ in range(300):
        a, b = tree(draw, 3), tree(draw, 3)
        matched = main_text.align(" ".join(skeleton(a)), " ".join(skeleton(b)))
        found = [m for m in matched if m >= 0]
        assert len(found) == most(a, b) and found == sorted(set(found))


def test_folds(spark):
    ids = spark.createDataFrame([(k,) for k in (1, 20, 300, None)], "doc_id long")
    found = [r[0] for r in ids.select(language.in_fold("doc_id", 4, 2)).collect()]
    assert found == [zlib.crc32(str(k).encode()) % 4 == 2 for k in (1, 20, 300)] + [False]
