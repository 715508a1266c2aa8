"""Document fingerprints from randomised lexicon subsets (I-Match).

A text's distinct terms within a band of inverse document frequency are sorted
and dealt to 32 random subsets of the lexicon; the terms of each subset are
hashed together. Small changes leave most subsets alone, so the share of equal
hashes tells how alike two texts are. Long texts use sparser lexicons, of which
each holds a quarter of the one before, so that a subset meets a few terms of a
text of any length. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkseg.session import shuffle_partitions
from sparkseg.sources.writers import stored

COUNTERS = 1 << 18  # bits that mark common terms by their hashes
SUBSETS = 32
DENSE = 128  # terms that the first lexicon of a text may leave
DIGITS = 4  # of a subset's hash
NONE = "-" * DIGITS


def _row_key() -> Column:
    """Tells rows apart; copies of a text under many ids do not meet in one task."""
    return F.xxhash64("id", "text")


def _hashed_terms(text: str) -> str:
    """SQL for the sorted distinct hashes of the lower-case words of ``text``."""
    return f"sort_array(array_distinct(transform(filter(split(lower({text}), '\\\\s+'), w -> w <> ''), w -> xxhash64(w))))"


def document_counts(texts: DataFrame) -> DataFrame:
    """``(term, n, key)`` of ``texts(id, text)``: rows that hold each term, and the row's key if it is one."""
    terms = texts.select(_row_key().alias("key"), F.explode(F.expr(_hashed_terms("text"))).alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("key"))


def terms_outside_band(texts: DataFrame, least_idf: float) -> DataFrame:
    """The terms of :func:`document_counts` that are too common or in one row only."""
    idf = F.log(F.lit(float(max(texts.count(), 1))) / F.col("n"))
    # tiny corpora give no evidence about frequencies: there a term must be seen a few times to be common
    return document_counts(texts).where((F.col("n") == 1) | ((idf < least_idf) & (F.col("n") > 3)))


def common_terms(outside: DataFrame) -> list[int]:
    """A bitmap of the terms below the band, 64 bits to a number. Its size is fixed."""
    common = outside.where("n > 1").select(F.expr(f"pmod(term, {COUNTERS})").alias("bit"))
    words = common.groupBy(F.expr("bit div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
    found = {r["word"]: r["bits"] for r in words.collect()}
    return [found.get(k, 0) for k in range(COUNTERS // 64)]


def _banded(texts: DataFrame, least_idf: float) -> tuple[DataFrame, list[int]]:
    """``texts`` with ``lone``, the terms that no other row holds, and the bitmap of common terms."""
    outside = stored(terms_outside_band(texts, least_idf), "terms_outside_band")
    lone = outside.where("n = 1").groupBy("key").agg(F.collect_list("term").alias("lone"))
    known = texts.withColumn("key", _row_key()).join(lone, "key", "left").drop("key")
    return known.withColumn("lone", F.coalesce("lone", F.expr("array()").cast("array<bigint>"))), common_terms(outside)


def _with_fingerprint(df: DataFrame, text: str, bitmap: list[int], lone: str, name: str) -> DataFrame:
    """Add ``name``, the fingerprint of column ``text``, which holds no nulls, without the terms in array ``lone``.

    It reads ``level:hashes``, with the hashes of the text's first lexicon and
    of the next sparser one. A text without a term in the band has a hash of
    the whole text instead.
    """
    bits = "array(" + ",".join(f"{b}L" if b > -(1 << 63) else "bigint('-9223372036854775808')" for b in bitmap) + ")"
    banded = f"filter(_terms, t -> getbit({bits}[int(pmod(t, {COUNTERS}) div 64)], int(pmod(t, {COUNTERS}) % 64)) = 0)"
    # the low bits of a hash choose the sparser lexicons, the high ones the subset
    level = f"int(greatest(0, ceil(log(4, size(_terms) / {DENSE}))))"
    dealt = f"transform(sequence(0, {SUBSETS - 1}), k -> filter({{terms}}, t -> shiftrightunsigned(t, {64 - SUBSETS.bit_length() + 1}) = k))"
    hashed = f"array_join(transform({dealt}, s -> if(size(s) = 0, '{NONE}', right(lpad(hex(xxhash64(s)), 16, '0'), {DIGITS}))), '')"
    return (
        df.withColumn("_terms", F.expr(f"array_except({_hashed_terms(text)}, {lone})"))
        .withColumn("_terms", F.expr(banded))
        .withColumn("_level", F.expr(level))
        .withColumn("_first", F.expr("filter(_terms, t -> t & (shiftleft(1L, 2 * _level) - 1) = 0)"))
        .withColumn("_next", F.expr("filter(_first, t -> t & (shiftleft(1L, 2 * _level + 2) - 1) = 0)"))
        .withColumn(
            name,
            F.when(F.size("_first") == 0, F.concat(F.lit("~"), F.lower(F.lpad(F.hex(F.xxhash64(text)), 16, "0")))).otherwise(
                F.lower(F.concat(F.char(_level_code()), F.lit(":"), F.expr(hashed.format(terms="_first")), F.expr(hashed.format(terms="_next"))))
            ),
        )
        .drop("_terms", "_level", "_first", "_next")
    )


def _level_code() -> Column:
    return F.col("_level") + F.lit(ord("0"))


def likeness(one: str, other: str) -> Column:
    """How alike two fingerprint columns are, from 0 to 1; equal fingerprints give 1.

    The share of equal hashes among the subsets that either text meets, over
    the lexicons that both fingerprints cover.
    """
    half = SUBSETS
    pair = (
        f"transform(sequence(0, if(ascii({one}) = ascii({other}), {2 * half - 1}, {half - 1})), k -> struct("
        f"substring({one}, 3 + {DIGITS} * (k + if(ascii({other}) > ascii({one}), {half}, 0)), {DIGITS}) as a,"
        f"substring({other}, 3 + {DIGITS} * (k + if(ascii({one}) > ascii({other}), {half}, 0)), {DIGITS}) as b))"
    )
    met = f"filter({pair}, p -> p.a <> '{NONE}' or p.b <> '{NONE}')"
    share = f"aggregate({met}, struct(0 as same, 0 as n), (s, p) -> struct(s.same + int(p.a = p.b) as same, s.n + 1 as n), s -> if(s.n = 0, 0D, s.same / s.n))"
    return F.expr(
        f"case when {one} = {other} then 1D when {one} like '~%' or {other} like '~%'"
        f" or abs(ascii({one}) - ascii({other})) > 1 then 0D else {share} end"
    )


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs(id, ...)`` with ``next_<column>`` of the row with the next larger id; the last takes the first's.

    Rows are cut into ranges of ids, one per shuffle partition, and each range
    also gets the first row of the range after it, so every row meets its
    successor within its own range and is moved once. Rows that share an id
    follow each other by their text's hash; null ids come first.
    """
    slices = shuffle_partitions(docs.sparkSession)
    ids = docs.select(F.col("id").cast("double").alias("id"))
    bounds = ids.approxQuantile("id", [k / slices for k in range(1, slices)], 0.1 / slices) if slices > 1 else []
    edges = "array(" + ",".join(f"{b!r}D" for b in sorted(set(bounds))) + ")" if bounds else "array()"
    place = F.expr(f"size(filter({edges}, b -> b < double(id)))") if bounds else F.lit(0)
    placed = docs.withColumn("_check", F.xxhash64("text")).withColumn("_slice", place)

    firsts = placed.groupBy("_slice").agg(F.min(F.struct("id", "_check")).alias("first")).collect()  # one row per range
    order = sorted(r["_slice"] for r in firsts)
    before = {s: order[k - 1] for k, s in enumerate(order)}  # the first range follows the last
    spark = docs.sparkSession
    kind = docs.schema["id"].dataType.simpleString()
    heads = spark.createDataFrame(
        [(r["first"]["id"], r["first"]["_check"], before[r["_slice"]]) for r in firsts], f"_head {kind}, _head_check bigint, _before int"
    )
    is_head = F.col("id").eqNullSafe(F.col("_head")) & F.col("_check").eqNullSafe(F.col("_head_check"))
    copies = F.expr("if(_before is null, array(struct(_slice as at, false as guest)), array(struct(_slice as at, false as guest), struct(_before as at, true as guest)))")
    spread = placed.join(F.broadcast(heads), is_head, "left").withColumn("_copy", F.explode(copies))
    spread = spread.select("id", "_check", F.col("_copy.at").alias("_slice"), F.col("_copy.guest").alias("_guest"), *columns)
    follow = Window.partitionBy("_slice").orderBy("_guest", "id", "_check")
    found = spread.select("id", "_guest", *columns, *[F.lead(c).over(follow).alias(f"next_{c}") for c in columns])
    return found.where(~F.col("_guest")).drop("_guest")


def fingerprints(docs: DataFrame, least_idf: float = 3.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, fingerprint)``, one row per row of ``docs``; null texts count as empty.

    The band leaves out terms with an inverse document frequency below
    ``least_idf``, and those that only one row holds, such as typos and numbers.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    known, bitmap = _banded(texts, least_idf)
    return _with_fingerprint(known, "text", bitmap, "lone", "fingerprint").drop("lone")


def compare_with_edits(docs: DataFrame, least_idf: float = 3.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints stand up to a heavy edit: half of each text is replaced.

    The last half of each text gives way to the first characters of the next
    document, by ascending id, as many as were cut or all it has; the last
    document is followed by the first. Returns ``(id_col, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next)``,
    one row per row of ``docs``, with the likeness of each fingerprint to the
    edited text's and to the next document's. Null texts count as empty.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    known, bitmap = _banded(texts, least_idf)
    printed = _with_fingerprint(known, "text", bitmap, "lone", "fingerprint")
    rows = with_next(printed, ["text", "fingerprint", "lone"]).withColumn("n_chars", F.length("text").cast("bigint"))
    edited = F.expr("concat(left(text, int(n_chars - n_chars div 2)), left(next_text, int(n_chars div 2)))")
    rows = rows.select("id", "n_chars", "fingerprint", "next_fingerprint", edited.alias("edited"), F.concat("lone", "next_lone").alias("lone"))
    rows = _with_fingerprint(rows, "edited", bitmap, "lone", "edited_fingerprint")
    return rows.select(
        F.col("id").alias(id_col),
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
