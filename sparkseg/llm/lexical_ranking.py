"""Ranked lexical search with hashed max-sketches.

A document's sketch has one cell per hash value of a term and keeps the
largest impact among the terms that fall there. For a query, the sum of the
cells of its terms is never below its score, so documents are scored exactly
only in descending order of that bound, until it falls below the k-th score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkseg.sources.writers import stored

WIDTH = 1024  # cells of a sketch
BLOCK = 2048  # documents whose sketches are held at once
RESCORED = 256  # documents scored exactly at a time
PASS_TERMS = 2_000_000  # terms of all queries that one pass over the documents answers

#: Keeps ASCII letters and digits and all other characters' bytes, lower-cases A-Z, blanks the rest.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Maximal runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(TERM_BYTES).split()


class Queries:
    """The terms of a set of queries, numbered, and each query's term numbers."""

    def __init__(self, queries: list[tuple[str | None, list[bytes]]]) -> None:
        self.ids = [i for i, _ in queries]
        self.numbers = {t: n for n, t in enumerate(sorted({t for _, own in queries for t in own}))}
        self.terms = [np.array(sorted(self.numbers[t] for t in own), np.int64) for _, own in queries]

    def counts(self, words: list[bytes]) -> tuple[list[int], list[int]]:
        """Numbers and occurrences of the query terms among a document's words."""
        found = Counter(filter(None.__ne__, map(self.numbers.get, words)))
        return list(found), list(found.values())


def _query_sets(queries: DataFrame, id_col: str, text_col: str) -> Iterator[Queries]:
    """All queries in sets of bounded size; rows with the same id are one query."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms(t))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.binary()))], ["id", "terms"])

    rows = queries.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(split, "id string, terms array<binary>")
    found = found.select("id", F.explode("terms").alias("term")).groupBy("id").agg(F.collect_set("term").alias("terms"))
    held, size = [], 0
    for row in stored(found, "query_terms").toLocalIterator():
        held.append((row["id"], [bytes(t) for t in row["terms"]]))
        size += len(row["terms"])
        if size >= PASS_TERMS:
            yield Queries(held)
            held, size = [], 0
    if held:
        yield Queries(held)


def _statistics(texts: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents that hold each query term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = np.zeros(len(queries.numbers), np.int64), 0, 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                words = terms(text)
                documents += bool(words)
                length += len(words)
                holding[list({n for n in map(queries.numbers.get, words) if n is not None})] += 1
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[-2, -1, seen]), pa.array(np.r_[documents, length, holding[seen]])], ["term", "n"]
        )

    totals = texts.select("text").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    found = dict(map(tuple, totals.collect()))  # one row per query term at most
    holding = np.zeros(len(queries.numbers), np.int64)
    for term, n in found.items():
        if term >= 0:
            holding[term] = n
    return found.get(-2, 0), found.get(-1, 0), holding


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how rare each term is."""
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)


def impacts(weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray, documents: int, length: int) -> np.ndarray:
    """What a term adds to a document's score, from its occurrences there and the document's length."""
    norm = 100 - 50 + (50 * lengths * documents) // max(length, 1)
    return weights * ((1_000_000_000 * counts) // (1000 * counts + 20 * norm))


class Block:
    """Sketches of some documents, beside the impacts they were folded from."""

    def __init__(self, terms: np.ndarray, impacts: np.ndarray, sizes: np.ndarray, width: int) -> None:
        self.terms, self.impacts, self.sizes = terms, impacts, sizes
        self.starts = np.r_[0, np.cumsum(sizes)[:-1]].astype(np.int64)
        self.width = width
        self.sketch = np.zeros((width, len(sizes)), np.int64)
        np.maximum.at(self.sketch, (terms % width, np.repeat(np.arange(len(sizes)), sizes)), impacts)

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """For each document, a number that its score is never above."""
        return self.sketch[query % self.width].sum(axis=0)

    def scores(self, rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; ``wanted`` marks the query's terms."""
        sizes = self.sizes[rows]
        past = np.r_[0, np.cumsum(sizes)]
        at = np.repeat(self.starts[rows] - past[:-1], sizes) + np.arange(past[-1])
        sums = np.r_[0, np.cumsum(self.impacts[at] * wanted[self.terms[at]])]
        return sums[past[1:]] - sums[past[:-1]]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def rank(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    width: int = WIDTH,
) -> DataFrame:
    """``(query_id_col, rank, id_col, score)``: the ``k`` best documents of each query with a score above 0.

    Terms are runs of letters, digits and non-ASCII characters; a query's terms
    count once. Rare terms weigh more, and repeats in a document, less the more
    there are and the longer it is. All figures are integers; equal scores are
    ranked by id. Each task keeps the best documents it has seen per query,
    and these short lists are merged.

    Null and empty texts have no term: such documents score nothing and count
    nowhere, such queries return nothing. Query rows with the same id are one
    query. Repeated documents count and rank as often as they occur; documents
    with a null id count but are not returned. Other columns play no part. An
    empty table gives an empty result. Queries are sent to the tasks in sets of
    about ``PASS_TERMS`` terms, each set with its own pass over the documents.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    kind = queries.schema[query_id_col].dataType.simpleString()
    found = None
    for asked in _query_sets(queries, query_id_col, query_text_col):
        part = _answers(texts, asked, k, width)
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "query string, id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").cast(kind).alias(query_id_col), "rank", F.col("id").alias(id_col), "score")


def _answers(texts: DataFrame, asked: Queries, k: int, width: int) -> DataFrame:
    documents, length, holding = _statistics(texts, asked)
    weights = term_weights(documents, holding)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in asked.ids]
        wanted = np.zeros(len(weights), bool)

        def search(ids: list[int], lengths: list[int], found: list[tuple[list[int], list[int]]]) -> None:
            sizes = np.array([len(t) for t, _ in found], np.int64)
            numbers = np.array([t for own, _ in found for t in own], np.int64)
            counts = np.array([c for _, own in found for c in own], np.int64)
            added = impacts(weights[numbers], counts, np.repeat(np.array(lengths, np.int64), sizes), documents, length)
            block, rows = Block(numbers, added, sizes, width), np.array(ids, np.int64)
            for q, query in enumerate(asked.terms):
                bounds = block.bounds(query)
                scores, kept = best[q]
                candidates = np.flatnonzero(bounds >= max(scores[-1] if len(scores) == k else 1, 1))
                candidates = candidates[np.argsort(-bounds[candidates], kind="stable")]
                wanted[query] = True
                for i in range(0, len(candidates), RESCORED):
                    chosen = candidates[i : i + RESCORED]
                    # a document with the k-th score itself may still win by its id
                    if len(scores) == k and bounds[chosen[0]] < scores[-1]:
                        break
                    exact = block.scores(chosen, wanted)
                    real = exact > 0
                    scores, kept = _best(np.r_[scores, exact[real]], np.r_[kept, rows[chosen[real]]], k)
                wanted[query] = False
                best[q] = scores, kept

        ids, lengths, found = [], [], []
        for batch in batches:
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                words = terms(text)
                own = asked.counts(words)
                if i is not None and own[0]:
                    ids.append(i)
                    lengths.append(len(words))
                    found.append(own)
                if len(ids) == BLOCK:
                    search(ids, lengths, found)
                    ids, lengths, found = [], [], []
        if ids:
            search(ids, lengths, found)
        at = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([asked.ids[q] for q in at], pa.string()),
                pa.array(np.concatenate([i for _, i in best])),
                pa.array(np.concatenate([s for s, _ in best])),
            ],
            ["query", "id", "score"],
        )

    return texts.mapInArrow(run, "query string, id bigint, score bigint")
