"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage
before it kept. All stages but the last return the columns of ``docs``; the
last returns token sequences. Tokenizer files come from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseg.llm import language, mixing, packing, personal_data, simhash
from sparkseg.llm.jobs import PIECES, WORD_TOKENS, tokenizer_file
from sparkseg.sources.tables import read_table
from sparkseg.sources.writers import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents know; others go.

    A text that every known language explains clearly worse than random letters
    is in another one. A missing ``lang`` is filled in with the language found. Without any
    labelled document nothing can be told apart, and all documents with
    letters stay.
    """
    model = language.fit(docs, language.vocabulary_pieces(tokenizer_file(PIECES)))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs.select(F.struct(*docs.columns).alias("doc"), "text"), model, reject_foreign=True)
    kept = found.where(F.col("lang_pred") != language.UNKNOWN).select("doc.*", F.col("lang_pred").alias("_found"))
    return kept.withColumn("lang", F.coalesce("lang", "_found")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are at most two bits apart."""
    return simhash.keep_one(docs, shingle_words=3, radius=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = personal_data.mask(docs, personal_data.fit(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the weighted mix of sources takes it: not at all, once or twice."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, each from one document."""
    return packing.pack(docs, tokenizer_file(WORD_TOKENS))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder, storing the result of each."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
