"""Personal data in texts, found by labelers whose reliability is estimated.

Emails, IP addresses, card numbers and phone numbers of fixed forms are always
found. Looser candidates, such as phone numbers without a country code or
spelled-out addresses, are judged by three weak labelers: the strictness of
the form, lists of known parts, and the words before the span. Their votes are
counted over the whole corpus; expectation-maximisation estimates from the
counts how far each labeler can be trusted, and a logistic classifier trained
on the outcome decides each candidate.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

BASE = ("email", "ip", "card", "phone")

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# a match can only begin where a run of digits does, which keeps long runs linear
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Candidates that only the classifier can admit.
LOOSE = {
    "phone": re.compile(r"(?<![\w.+-])(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-]|\.[0-9])"),
    "email": re.compile(
        r"(?<![\w.])[A-Za-z0-9][A-Za-z0-9._-]{0,63} ?[\[({]at[\])}] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[({]dot[\])}]) ?[A-Za-z0-9-]{2,63})+"
    ),
    "account": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    "ssn": re.compile(r"(?<![\w.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
}
KINDS = (*BASE, "account", "ssn")

#: Known parts: ends of mail domains, and countries whose bank accounts begin with their code.
DOMAIN_ENDS = frozenset("com org net edu gov io info biz eu de fr es uk it nl ch at be us ca au".split())
COUNTRIES = frozenset("AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT SE".split())
#: Words that speak for or against personal data when they stand shortly before a span.
CUES = re.compile(
    r"\b(?:phone|tel|telephone|mobile|cell|fax|call|text|mail|email|e-mail|contact|iban|account|ssn|social security"
    r"|telefon|konto|téléphone|compte|teléfono|cuenta|correo)\b",
    re.IGNORECASE,
)
COUNTER_CUES = re.compile(
    r"\b(?:isbn|issn|version|section|figure|table|page|order|part|serial|model|total|price|score|lines?)\b|[$€£#=]", re.IGNORECASE
)
CONTEXT = 30


class Span(NamedTuple):
    start: int
    kind: str
    end: int


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            yield start, last
        at = text.find("@", last)


def _is_small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def fixed_spans(text: str) -> list[Span]:
    """Spans of the four fixed forms, by start and then by the order of ``BASE``."""
    spans = [Span(a, "email", b) for a, b in _emails(text)]
    if DIGIT.search(text):
        spans += [Span(*_at(m, "ip")) for m in IP.finditer(text) if all(map(_is_small, m[0].split(".")))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and _luhn(digits):
                    spans.append(Span(*_at(m, "card")))
        if "+" in text:
            spans += [Span(*_at(m, "phone")) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s.start, BASE.index(s.kind)))


def _at(match: re.Match, kind: str) -> tuple[int, str, int]:
    return match.start(), kind, match.end()


def loose_spans(text: str, taken: list[Span]) -> list[Span]:
    """Candidates that touch no span in ``taken`` and not each other, the earlier and longer first."""
    digits, marked = DIGIT.search(text), "at" in text and re.search(r"[\[({]at[\])}]", text)
    found = [
        Span(*_at(m, kind))
        for kind, form in LOOSE.items()
        if (marked if kind == "email" else digits)
        for m in form.finditer(text)
    ]
    free, fixed, last = [], iter(taken), 0
    ends = 0  # no fixed span that starts before the candidate's end reaches further than this
    following = next(fixed, None)
    for span in sorted(found, key=lambda s: (s.start, -s.end)):
        while following and following.start < span.end:
            ends, following = max(ends, following.end), next(fixed, None)
        if span.start >= max(ends, last):
            free.append(span)
            last = span.end
    return free


def votes(text: str, span: Span) -> tuple[str, int, int, int]:
    """Kind and the three labelers' votes: 1 for personal data, -1 against, 0 for no opinion."""
    found = text[span.start : span.end]
    before = text[max(0, span.start - CONTEXT) : span.start]
    digits = DIGIT.findall(found)
    if span.kind == "email":
        form = 1 if "@" in found else 0
        listed = 1 if re.split(r"[^A-Za-z0-9]+", found.strip("])} "))[-1].lower() in DOMAIN_ENDS else -1
    elif span.kind == "account":
        moved = re.sub(" ", "", found[4:] + found[:4])
        form = 1 if int("".join(str(int(c, 36)) for c in moved)) % 97 == 1 else -1
        listed = 1 if found[:2] in COUNTRIES else -1
    else:
        form = 1 if span.kind in ("ip", "card") or found[0] in "+(" or span.kind == "ssn" else 0
        listed = -1 if len(set(digits)) == 1 or "".join(digits[:3]) in ("000", "123") else 0
    cue = 1 if CUES.search(before) else -1 if COUNTER_CUES.search(before) else 0
    return span.kind, form, listed, cue


def estimate(counts: Mapping[tuple[str, int, int, int], int], rounds: int = 100) -> dict[tuple, float]:
    """Chance that a candidate with a given pattern of votes is personal data.

    A labeler's reliability is how often it is right when it votes, on true
    and on false spans; having no opinion says nothing. Expectation-maximisation
    finds it, together with the share of true spans per kind, from how often
    the labelers agree. Pseudo-counts favour labelers that are right more often
    than not, which also settles corpora with few candidates.
    """
    patterns = sorted(counts)
    n = np.array([counts[p] for p in patterns], float)
    kind = np.array([KINDS.index(p[0]) for p in patterns], int)
    vote = np.array([p[1:] for p in patterns], int).reshape(-1, 3)
    # chance of a vote for personal data, on false and on true spans
    prior = np.array([[2.0, 8.0], [8.0, 2.0]]) * max(1.0, n.sum() / 100)
    rates = np.repeat((prior[:, :1] / prior.sum(axis=1, keepdims=True)), 3, axis=1)
    shares = np.full(len(KINDS), 0.5)
    chance = np.zeros(len(patterns))
    for _ in range(rounds):
        sides = np.where(vote > 0, rates[:, None, :], np.where(vote < 0, 1 - rates[:, None, :], 1.0)).prod(axis=2)
        false, true = sides * np.stack([1 - shares[kind], shares[kind]])
        chance = true / (true + false)
        shares = (1 + np.bincount(kind, n * chance, len(KINDS))) / (2 + np.bincount(kind, n, len(KINDS)))
        for side, weight in enumerate((n * (1 - chance), n * chance)):
            in_favour, against = weight @ (vote > 0), weight @ (vote < 0)
            rates[side] = (prior[side, 0] + in_favour) / (prior[side].sum() + in_favour + against)
    return dict(zip(patterns, chance.tolist()))


def _features(pattern: tuple[str, int, int, int]) -> list[float]:
    kind, *vote = pattern
    return [*(float(kind == k) for k in KINDS), *(float(v == s) for v in vote for s in (-1, 1))]


@dataclass(frozen=True)
class SpanClassifier:
    weights: np.ndarray

    def admits(self, pattern: tuple[str, int, int, int]) -> bool:
        return float(np.dot(self.weights, _features(pattern))) >= 0


def train(counts: Mapping[tuple[str, int, int, int], int], rounds: int = 300) -> SpanClassifier:
    """A logistic classifier of candidates, trained on the estimated chances as soft labels."""
    chances = estimate(counts)
    x = np.array([_features(p) for p in chances]).reshape(len(chances), len(KINDS) + 6)
    y, n = np.array(list(chances.values())), np.array([counts[p] for p in chances], float)
    # a first belief where nothing was seen: votes for or against decide, and no vote is not enough
    start = np.r_[np.full(len(KINDS), -0.5), np.tile([-1.0, 1.0], 3)]
    weights = start.copy()
    n = n / max(n.sum(), 1) * min(n.sum(), 1000)
    for _ in range(rounds if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (p - y)) + (weights - start)
        bend = (x * (n * p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1])
        step = np.linalg.solve(bend, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return SpanClassifier(weights)


def fit(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Count the labelers' votes on every candidate of the corpus and train the classifier on them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                fixed = fixed_spans(text)
                counts.update(votes(text, s) for s in [*fixed, *loose_spans(text, fixed)])
        columns = list(zip(*counts)) or [(), (), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), *(pa.array(c, pa.int32()) for c in columns[1:]), pa.array(list(counts.values()), pa.int64())],
            ["kind", "form", "listed", "cue", "n"],
        )

    # a text without a digit, an @ or a bracketed "at" has no candidate
    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike(r"[0-9@]|[\[({]at[\])}]"))
    table = texts.mapInArrow(run, "kind string, form int, listed int, cue int, n bigint")
    # at most one row per kind and pattern of votes
    rows = table.groupBy("kind", "form", "listed", "cue").agg(F.sum("n").alias("n")).collect()
    return train({(r["kind"], r["form"], r["listed"], r["cue"]): r["n"] for r in rows})


def spans(text: str | None, classifier: SpanClassifier) -> tuple[list[Span], list[Span]]:
    """The fixed spans of a text, and the candidates that the classifier admits."""
    text = text or ""
    fixed = fixed_spans(text)
    return fixed, [s for s in loose_spans(text, fixed) if classifier.admits(votes(text, s))]


def listed(found: list[Span]) -> str:
    """``kind:start:end`` of each span, joined by commas, by start and then kind."""
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in sorted(found, key=lambda s: (s.start, KINDS.index(s.kind))))


def find(docs: DataFrame, classifier: SpanClassifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every whole text.

    Returns ``(id_col, n_email, n_ip, n_card, n_phone, base_spans, spans)``,
    one row per row of ``docs``. Counts and ``base_spans`` are of the fixed
    forms; ``spans`` also has what the classifier admits. Positions count code
    points, ends are exclusive. Null and empty texts have no spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [spans(t, classifier) for t in batch.column("text").to_pylist()]
            counts = [pa.array([sum(s.kind == k for s in fixed) for fixed, _ in rows], pa.int64()) for k in BASE]
            texts = [pa.array([listed(f) for f, _ in rows], pa.string()), pa.array([listed(f + m) for f, m in rows], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *counts, *texts], [f.name for f in schema])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType(
        [rows.schema["id"], *(StructField(f"n_{k}", LongType()) for k in BASE)]
        + [StructField(name, StringType()) for name in ("base_spans", "spans")]
    )
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def masked(text: str, found: list[Span]) -> str:
    """``text`` with every span replaced by its kind in brackets; spans that overlap are merged."""
    out, last = [], 0
    for span in sorted(found):
        if span.start >= last:
            out += (text[last : span.start], f"[{span.kind.upper()}]")
        last = max(last, span.end)
    return "".join([*out, text[last:]])


def mask(docs: DataFrame, classifier: SpanClassifier, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by its kind; null texts stay null."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            clean = [t and masked(t, [s for some in spans(t, classifier) for s in some]) for t in texts]
            yield batch.set_column(place, text_col, pa.array(clean, pa.string()))

    return docs.mapInArrow(run, docs.schema)
