"""Corpus jobs over the text tables of a dataset folder.

Each job takes ``(spark, root)``, applies one operator of this package to a
whole table and returns a lazy DataFrame with compact columns. The tables are
``documents(doc_id, text, lang, source, n_chars)``, ``pages(page_id, url,
html)``, ``embeddings(vec_id, embedding)``, ``labels(doc_id, toxic)`` and
``benchmark(item_id, text)``.
Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names, on every worker.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseg.llm import (
    language,
    lexical_ranking,
    lexicon_fingerprint,
    mixing,
    neighbours,
    packing,
    personal_data,
    repeated_text,
    simhash,
    toxicity,
)
from sparkseg.llm import main_text as pages
from sparkseg.llm import token_counts as tokens
from sparkseg.sources.tables import read_table

PIECES = "piece_bpe_32k.model"
WORD_TOKENS = "word_bpe_49k.json"
BYTE_TOKENS = "byte_bpe_50k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return pages.main_text(read_table(spark, root, "pages"))


def identify_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", language.in_fold("doc_id", 4, 2))
    model = language.fit(docs.where(~F.col("held_out")), language.vocabulary_pieces(tokenizer_file(PIECES)))
    found = language.identify(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find(docs, personal_data.fit(docs))
    counts = [f"n_{kind}" for kind in personal_data.BASE]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mix(read_table(spark, root, "documents"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies among the training sequences."""
    packed = packing.pack(read_table(spark, root, "documents"), tokenizer_file(WORD_TOKENS))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = language.in_fold("doc_id", 5, 0)
    model = toxicity.fit(docs, read_table(spark, root, "labels").where(~held_out))
    return toxicity.score(docs.withColumn("held_out", held_out), model).select("doc_id", "held_out", "score", "predicted")


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def fingerprint_edits(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and how it stands up to replacing half of the text."""
    return lexicon_fingerprint.compare_with_edits(read_table(spark, root, "documents"))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return tokens.token_counts(read_table(spark, root, "documents"), tokenizer_file(BYTE_TOKENS))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once passages of 20 words or more stand only where they come first."""
    kept = repeated_text.remove_repeats(read_table(spark, root, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def rank_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best by their words."""
    return lexical_ranking.rank(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=50)
