"""Language identification with segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, which a
forward pass over the word gives exactly; no single segmentation is chosen. A
text's score is the product over its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sparkseg.sources.writers import stored

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]{1,48}")  # longer runs of letters are scored in parts
START = "▁"  # marks the start of a word in the vocabulary
LONGEST_PIECE = 12
LETTER_BITS = 21  # of a Unicode code point
FLOOR = 1e-7  # probability of a letter that the vocabulary lacks, in every language
#: Log probability of a letter or word start in text of no learned language: all of 26 letters and the start alike.
BACKGROUND = -float(np.log(27))
EVIDENCE = 20.0  # log odds against all learned languages that make a text foreign
CACHED_WORDS = 300_000
WORDS_AT_ONCE = 4096
BYTES_AT_ONCE = 4_000_000


def vocabulary_pieces(model_file: str) -> list[str]:
    """The lower-case letter pieces of a SentencePiece model, with or without a word start."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return sorted(
        {p for p in pieces if p == p.lower() and len(p) <= LONGEST_PIECE and LETTERS.fullmatch(p.removeprefix(START))}
    )


@dataclass(frozen=True)
class PieceTree:
    """All pieces as a prefix tree that numpy can walk for many words at once.

    A step from a node along a letter is a number made of both; ``steps`` holds
    all that exist, in order, and ``reached`` the node that each leads to.
    """

    steps: np.ndarray
    reached: np.ndarray
    pieces: np.ndarray  # number of the piece that ends in each node, or -1

    @staticmethod
    def of(pieces: Sequence[str]) -> PieceTree:
        nodes = {"": 0}
        for piece in pieces:
            for n in range(1, len(piece) + 1):
                nodes.setdefault(piece[:n], len(nodes))
        steps = {nodes[p[:-1]] << LETTER_BITS | ord(p[-1]): n for p, n in nodes.items() if p}
        order, ends = sorted(steps), np.full(len(nodes), -1)
        ends[[nodes[p] for p in pieces]] = np.arange(len(pieces))
        return PieceTree(np.array(order, np.int64), np.array([steps[k] for k in order], np.int64), ends)

    def walk(self, nodes: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which steps exist, and the nodes that those lead to."""
        wanted = nodes << LETTER_BITS | letters
        at = np.searchsorted(self.steps, wanted).clip(max=max(0, len(self.steps) - 1))
        exists = self.steps[at] == wanted if len(self.steps) else np.zeros(len(wanted), bool)
        return exists, self.reached[at[exists]]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    tree: PieceTree
    probabilities: np.ndarray  # one row per piece and a last one for unknown letters, one column per language
    unjudged: tuple[int, ...] = ()  # languages whose own texts are no likelier than the background, as with many-letter scripts


@dataclass
class Lattice:
    """All pieces found in some words: word, first and end position, and piece number of each."""

    word: np.ndarray
    first: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    lengths: np.ndarray


def _lattice(words: Sequence[str], model: LanguageModel) -> Lattice:
    marked = [START + word for word in words]
    lengths = np.array([len(m) for m in marked])
    letters = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.int64)
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    left = lengths[word] - place  # letters from here to the end of the word
    open_, nodes, found = np.arange(len(letters)), np.zeros(len(letters), np.int64), []
    for size in range(1, LONGEST_PIECE + 1):
        room = left[open_] >= size
        open_, nodes = open_[room], nodes[room]
        exists, reached = model.tree.walk(nodes, letters[open_ + size - 1])
        pieces = np.full(len(open_), -1)
        pieces[exists] = model.tree.pieces[reached]
        if size == 1:
            pieces[pieces < 0] = len(model.probabilities) - 1
        is_piece = pieces >= 0
        found.append((open_[is_piece], np.full(is_piece.sum(), size), pieces[is_piece]))
        open_, nodes = open_[exists], reached
    at, size, piece = (np.concatenate(parts) for parts in zip(*found))
    return Lattice(word[at], place[at], place[at] + size, piece, lengths)


def _pass(lattice: Lattice, weights: np.ndarray, source: np.ndarray, into: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Sum over all paths that reach each position, moving along ``source -> into`` in ``order``."""
    width = int(lattice.lengths.max()) + 1
    reach = np.zeros((len(lattice.lengths) * width, weights.shape[1]))
    reach[order[0]] = 1.0
    steps = np.lexsort((lattice.word, into * order[1]))
    bounds = np.flatnonzero(np.diff(into[steps])) + 1
    for group in np.split(steps, bounds):
        values = reach[lattice.word[group] * width + source[group]] * weights[group]
        # the pieces of one word that end in one place stand together
        starts = np.flatnonzero(np.r_[True, np.diff(lattice.word[group]) != 0])
        at = lattice.word[group][starts] * width + into[group[0]]
        reach[at] += np.add.reduceat(values, starts, axis=0)
    return reach.reshape(len(lattice.lengths), width, -1)


def _forward(lattice: Lattice, weights: np.ndarray) -> np.ndarray:
    width = int(lattice.lengths.max()) + 1
    begin = np.arange(len(lattice.lengths)) * width
    return _pass(lattice, weights, lattice.first, lattice.end, (begin, 1))


def word_log_probabilities(words: Sequence[str], model: LanguageModel) -> np.ndarray:
    """Log probability of each word (rows) in each language (columns), over all segmentations."""
    out = np.empty((len(words), len(model.languages)))
    by_length = np.argsort([len(w) for w in words], kind="stable")
    for i in range(0, len(words), WORDS_AT_ONCE):
        chosen = by_length[i : i + WORDS_AT_ONCE]
        lattice = _lattice([words[k] for k in chosen], model)
        reach = _forward(lattice, model.probabilities[lattice.piece])
        out[chosen] = np.log(np.maximum(reach[np.arange(len(chosen)), lattice.lengths], 1e-300))
    return out


def expected_pieces(words: Sequence[str], counts: np.ndarray, languages: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Expected use of each piece per language when every segmentation counts by its probability."""
    total = np.zeros_like(model.probabilities)
    for i in range(0, len(words), WORDS_AT_ONCE):
        some, count, language = words[i : i + WORDS_AT_ONCE], counts[i : i + WORDS_AT_ONCE], languages[i : i + WORDS_AT_ONCE]
        lattice = _lattice(some, model)
        weights = model.probabilities[lattice.piece, language[lattice.word]][:, None]
        width = int(lattice.lengths.max()) + 1
        before = _forward(lattice, weights)[:, :, 0]
        ends = np.arange(len(some)) * width + lattice.lengths
        after = _pass(lattice, weights, lattice.end, lattice.first, (ends, -1))[:, :, 0]
        whole = np.maximum(before[np.arange(len(some)), lattice.lengths], 1e-300)
        share = before[lattice.word, lattice.first] * weights[:, 0] * after[lattice.word, lattice.end]
        share *= (count / whole)[lattice.word]
        np.add.at(total, (lattice.piece, language[lattice.word]), share)
    return total


def _normalised(expected: np.ndarray) -> np.ndarray:
    smoothed = expected + 0.05
    smoothed /= smoothed.sum(axis=0, keepdims=True)
    smoothed[-1] = FLOOR
    return smoothed


def _unjudged(pieces: Sequence[str], expected: np.ndarray, probabilities: np.ndarray) -> tuple[int, ...]:
    """Languages whose own texts, by their expected pieces, are no likelier per letter than the background."""
    sizes = np.array([*map(len, pieces), 1], float)  # the last row is one letter that the vocabulary lacks
    chance = (expected * np.log(probabilities)).sum(axis=0)
    return tuple(np.flatnonzero(chance <= BACKGROUND * (sizes @ expected)).tolist())


def fit(
    docs: DataFrame,
    pieces: Sequence[str],
    text_col: str = "text",
    lang_col: str = "lang",
    max_documents: int = 4_000,
    rounds: int = 2,
) -> LanguageModel:
    """Learn piece probabilities from texts with a known language by expectation-maximisation.

    About ``max_documents`` labelled documents, chosen by a hash of their
    text, are enough for the few ten thousand probabilities of a language;
    smaller tables are used whole. Rows with a null text or language teach
    nothing. Without any labelled row the model knows no language.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    languages = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    names = tuple(sorted(languages))
    number = {name: k for k, name in enumerate(names)}
    model = LanguageModel(names, PieceTree.of(pieces), np.full((len(pieces) + 1, len(names)), 1.0 / (len(pieces) + 1)))
    if not names:
        return model
    # every language gets the same room, so a rare one is not crowded out
    room = max_documents / len(names)
    share = F.create_map(*[F.lit(x) for name, n in languages.items() for x in (name, min(1.0, room / n))])
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                k = number[lang]
                found.update((k, w) for w in LETTERS.findall(text.lower()))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([k for k, _ in found], pa.int32()),
                    pa.array([w for _, w in found], pa.string()),
                    pa.array(list(found.values()), pa.int64()),
                ],
                ["language", "word", "n"],
            )

    words = chosen.mapInArrow(counted, "language int, word string, n bigint").groupBy("language", "word")
    words = stored(words.agg(F.sum("n").alias("n")), "language_words")
    total = np.zeros_like(model.probabilities)
    for _ in range(rounds):

        def expected(batches: Iterator[pa.RecordBatch], model: LanguageModel = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(model.probabilities)
            for batch in batches:
                total += expected_pieces(
                    batch.column("word").to_pylist(),
                    batch.column("n").to_numpy().astype(float),
                    batch.column("language").to_numpy(),
                    model,
                )
            piece, language = np.nonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece), pa.array(language), pa.array(total[piece, language])], ["piece", "language", "n"]
            )

        sums = words.mapInArrow(expected, "piece bigint, language bigint, n double").groupBy("piece", "language")
        table = sums.agg(F.sum("n").alias("n")).toPandas()  # at most one row per piece and language
        total = np.zeros_like(model.probabilities)
        total[table["piece"], table["language"]] = table["n"]
        model = LanguageModel(names, model.tree, _normalised(total))
    return LanguageModel(names, model.tree, model.probabilities, _unjudged(pieces, total, model.probabilities))


class WordScores:
    """Remembers the scores of recent words; starts afresh when it has grown too large."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.rows: dict[str, int] = {}
        self.table = np.empty((0, len(model.languages)))

    def _rows(self, words: list[str]) -> np.ndarray:
        if len(self.rows) > CACHED_WORDS:
            self.rows, self.table = {}, self.table[:0]
        new = [w for w in dict.fromkeys(words) if w not in self.rows]
        if new:
            self.rows.update(zip(new, range(len(self.table), len(self.table) + len(new))))
            self.table = np.concatenate([self.table, word_log_probabilities(new, self.model)])
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))

    def totals(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of words, of letters and word starts, and summed log probabilities per language, of each text."""
        letters = pc.replace_substring_regex(pc.utf8_lower(texts), r"\PL+", " ")
        parts = pc.split_pattern(letters, " ")
        coded = parts.flatten().dictionary_encode()
        # an empty part stands before and after the first and last word
        found = [LETTERS.findall(p) for p in coded.dictionary.to_pylist()]
        counts = np.array([len(f) for f in found])
        sizes = np.array([sum(map(len, f)) for f in found]) + counts
        table = np.zeros((len(found), len(self.model.languages)))
        rows = self._rows(list(chain.from_iterable(found)))
        np.add.at(table, np.repeat(np.arange(len(found)), counts), self.table[rows])
        codes = coded.indices.to_numpy()
        firsts = np.r_[0, np.cumsum(pc.list_value_length(parts).to_numpy())[:-1]].astype(np.int64)
        return tuple(np.add.reduceat(values[codes], firsts, axis=0) for values in (counts, sizes, table))


def is_foreign(size: int, total: np.ndarray, model: LanguageModel) -> bool:
    """Whether every learned language explains a text clearly worse than the background does."""
    best = total.max()
    return best < BACKGROUND * size - EVIDENCE and all(total[k] < best - EVIDENCE for k in model.unjudged)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", reject_foreign: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` appended, from the whole text of each row.

    ``score`` is the posterior probability of the predicted language when all
    languages are equally likely beforehand. A null text, a text without
    letters, or a model without languages gives ``und`` and score 0; with
    ``reject_foreign``, so does a text in none of the learned languages. Columns
    of ``docs`` that are already named like the two new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(model)
        for batch in batches:
            texts = pc.fill_null(batch.column(text_col), "")
            best = [(UNKNOWN, 0.0)] * batch.num_rows
            ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
            i = 0
            while i < len(texts) and model.languages:
                j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + BYTES_AT_ONCE)))
                for k, (n, size, total) in enumerate(zip(*scores.totals(texts[i:j])), i):
                    if n and not (reject_foreign and is_foreign(size, total, model)):
                        chances = np.exp(total - total.max())
                        top = int(chances.argmax())
                        best[k] = (model.languages[top], float(chances[top] / chances.sum()))
                i = j
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([b[0] for b in best], pa.string()), pa.array([b[1] for b in best], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"],
            )

    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(run, schema)


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to ``fold`` of ``folds`` by the CRC-32 of its id; null ids belong to none."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))
