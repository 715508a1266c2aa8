"""Toxicity scores from a weighted finite-state grammar of clauses.

A text is a sequence of clauses, and a clause a sequence of words. A lexicon
writes one letter per word: insult, threat, target, negation, reported speech or
other. Small transducers then rewrite the letters of insults and threats by what
governs them, so that each ends as one pattern, for example *insult aimed at
someone* or *insult in reported speech*. Each pattern has a weight, so an insult
that is negated or only reported can count for less than a direct one. Weights
and the insult lexicon beyond a few common English words are learned from
labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

#: Words that begin the lexicon, by the symbol that their transducer writes.
LEXICON = {
    "insult": "idiot idiots moron morons stupid dumb loser losers scum trash clown pathetic worthless disgusting",
    "threat": "kill hurt destroy beat stab shoot burn die",
    "target": "you your yours youre they them he she him her these those people du ihr sie tu vous il elle usted ustedes ellos",
    "negation": "not no never isnt arent dont nicht kein keine nie pas jamais aucun nunca jamás tampoco",
    "report": "said says called calls wrote reported quoted claims sagte nannte schrieb dit écrit appelé dijo llamó escribió",
}
WORDS = re.compile(r"[^\W\d_]{1,64}|[.,;:!?\n]")
STEMS = (4, 5, 6, 7, 8)  # learned insults may be word beginnings of these lengths
LETTERS = {"insult": "I", "threat": "K", "target": "T", "negation": "N", "report": "R"}
OTHER, PAUSE, STOP = "o", ",", "."
AIMED = {"I": "i", "K": "k"}  # a threat counts only when it is aimed at someone
PATTERNS = "Iidr"  # plain, direct, denied and reported offences; a direct threat is k
NEGATION_REACH = 5  # words
FEATURES = ("any clause", "plain insults", "direct insults", "denied", "reported", "threats", "per clause")


@dataclass(frozen=True)
class ToxicityModel:
    symbols: Mapping[str, str]
    stems: frozenset[str]
    weights: np.ndarray = field(default_factory=lambda: np.r_[3.0, 1.0, 1.0, -1.0, -1.0, 1.0, 0.5, -2.0])


def _start_symbols() -> dict[str, str]:
    return {word: symbol for symbol, words in LEXICON.items() for word in words.split()}


class Reader(dict):
    """The letter that each word writes; answers are remembered."""

    def __init__(self, model: ToxicityModel) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> str:
        if len(self) > 500_000:
            self.clear()
        if not word.isalpha():
            letter = PAUSE if word in ",:" else STOP
        elif word in self.model.symbols:
            letter = LETTERS[self.model.symbols[word]]
        else:
            letter = LETTERS["insult"] if any(word[:n] in self.model.stems for n in STEMS) else OTHER
        self[word] = letter
        return letter


Step = Callable[[Hashable, str], tuple[Hashable, str]]


def _aim(seen: bool, letter: str) -> tuple[bool, str]:
    """An offence after a target is aimed at it."""
    return seen or letter == "T", AIMED.get(letter, letter) if seen else letter


def _deny(state: tuple[int, bool], letter: str) -> tuple[tuple[int, bool], str]:
    """Negation reaches the offences of the next few words, up to a pause or an address such as *you idiot*."""
    left, addressed = state
    if letter == "N":
        return (NEGATION_REACH, False), letter
    if letter == PAUSE or (addressed and letter in "Ii"):
        return (0, False), letter
    if left and letter in "Iik":
        return (left, False), "d"
    left = max(0, left - 1)
    return (left, left > 0 and letter == "T"), letter


def _report(state: int, letter: str) -> tuple[int, str]:
    """Reported speech follows its verb, perhaps after a pause, and ends at the next pause."""
    if letter == "R":
        return 1, letter
    if letter == PAUSE:
        return int(state == 1), letter
    return 2 * (state > 0), "r" if state and letter in "Iikd" else letter


def _report_before(state: int, letter: str) -> tuple[int, str]:
    """Read backwards: speech before a pause and its verb, as in *you idiot, she said*."""
    if letter == "R":
        return 1, letter
    if letter == PAUSE:
        return 3 if state in (1, 2) else 0, letter
    if state == 3:
        return 3, "r" if letter in "Iikd" else letter
    return 2 * (state == 1), letter  # one word, the speaker, may stand between


class Transducer:
    """Writes one letter for each that it reads."""

    def __init__(self, step: Step, start: Hashable) -> None:
        self.start = start
        self.arcs: dict[tuple[Hashable, str], tuple[Hashable, str]] = {}
        waiting, known = [start], {start}
        while waiting:
            state = waiting.pop()
            for letter in "IKTNRikdr" + OTHER + PAUSE:
                self.arcs[state, letter] = after = step(state, letter)
                if after[0] not in known:
                    known.add(after[0])
                    waiting.append(after[0])

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this one writes."""

        def step(state: tuple[Hashable, Hashable], letter: str) -> tuple[Hashable, str]:
            own, written = self.arcs[state[0], letter]
            second, last = other.arcs[state[1], written]
            return (own, second), last

        return Transducer(step, (self.start, other.start))

    def __call__(self, letters: str) -> str:
        state, out = self.start, []
        for letter in letters:
            state, written = self.arcs[state, letter]
            out.append(written)
        return "".join(out)


AIM = Transducer(_aim, False)
GOVERN = AIM.then(Transducer(_deny, (0, False))).then(Transducer(_report, 0))
REPORT_BEFORE = Transducer(_report_before, 0)


@lru_cache(maxsize=8192)
def clause_patterns(clause: str) -> tuple[int, ...]:
    """How often each of ``PATTERNS`` and a direct threat end up in a clause, given by its letters."""
    aimed_back = AIM(clause[::-1])[::-1]
    found = REPORT_BEFORE(GOVERN(aimed_back)[::-1])
    threats = found.count("k")
    plain, direct, denied, reported = map(found.count, PATTERNS)
    return plain, direct + threats, denied, reported, threats


def clause_features(text: str, read: Reader) -> np.ndarray:
    """Counts of matched clause patterns, damped, one number per entry of ``FEATURES``."""
    clauses = "".join(map(read.__getitem__, WORDS.findall(text.lower()))).split(STOP)
    counts = np.zeros(5)
    for clause in clauses:
        if "I" in clause or "K" in clause:
            counts += clause_patterns(clause)
    return np.r_[float(counts.sum() > 0), np.log1p(counts), counts.sum() / (len(clauses) + 1)]


def _terms(text: str) -> set[str]:
    """Words and word beginnings of a text; a beginning is marked with a hyphen."""
    words = {w for w in WORDS.findall(text.lower()) if w.isalpha()}
    return words | {w[:n] + "-" for w in words for n in STEMS if len(w) >= n}


def _logistic(features: np.ndarray, labels: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights and intercept of a ridge-penalised logistic regression, by Newton's method."""
    x = np.c_[features, np.ones(len(features))]
    weights, penalty = np.zeros(x.shape[1]), np.r_[np.full(features.shape[1], 0.1), 1e-3]
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - labels) + penalty * weights
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = 20_000,
    least_documents: int = 6,
) -> ToxicityModel:
    """Learn insults and pattern weights from labelled documents.

    About ``max_documents`` labelled documents, chosen by a hash of their id,
    are read. A word or word beginning becomes an insult when at least
    ``least_documents`` toxic documents have it and it is rare elsewhere.
    Without labels of both classes the built-in lexicon and weights are used.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    known = known.dropDuplicates(["id"])
    total = known.count()
    share = min(1.0, max_documents / max(total, 1))
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id").dropna()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                found[label].update(_terms(text))
                found[label][""] += 1  # counts the documents themselves
        for label in (0, 1):
            terms = list(found[label].items())
            for i in range(0, len(terms), 100_000):
                part = terms[i : i + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([t for t, _ in part], pa.string()), pa.array([n if label else 0 for _, n in part], pa.int64()),
                     pa.array([0 if label else n for _, n in part], pa.int64())],
                    ["term", "toxic", "clean"],
                )

    terms = texts.mapInArrow(counted, "term string, toxic bigint, clean bigint").groupBy("term")
    terms = terms.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # at most as many terms as the bounded sample holds, and only those typical of toxic texts
    telling = terms.where(f"term = '' or toxic >= {int(least_documents)} and toxic >= 12 * clean").collect()
    size = next((r for r in telling if r["term"] == ""), None)
    if size is None or not size["toxic"] or not size["clean"]:
        return ToxicityModel(_start_symbols(), frozenset())
    odds = size["clean"] / size["toxic"]
    chosen = [r["term"] for r in telling if r["term"] and r["toxic"] * odds > 40 * r["clean"]]
    symbols = {t: "insult" for t in chosen if not t.endswith("-")} | _start_symbols()
    model = ToxicityModel(symbols, frozenset(t[:-1] for t in chosen if t.endswith("-")))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = Reader(model)
        for batch in batches:
            rows = [clause_features(t, read).tolist() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.float64())), batch.column("label")], ["features", "label"]
            )

    table = texts.mapInArrow(described, "features array<double>, label int").toPandas()
    return ToxicityModel(symbols, model.stems, _logistic(np.stack(table["features"]), table["label"].to_numpy(float)))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from 0.5 on).

    The whole text is read. Null and empty texts get the score of a text
    without any matched clause. Columns already named so are replaced.
    """
    docs = docs.drop("score", "predicted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = Reader(model)
        for batch in batches:
            rows = [clause_features(t or "", read) for t in batch.column(text_col).to_pylist()]
            values = np.array(rows).reshape(len(rows), len(FEATURES)) @ model.weights[:-1] + model.weights[-1]
            chance = 1 / (1 + np.exp(-np.clip(values, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))],
                [*batch.schema.names, "score", "predicted"],
            )

    schema = StructType([*docs.schema, StructField("score", DoubleType()), StructField("predicted", IntegerType())])
    return docs.mapInArrow(run, schema)
