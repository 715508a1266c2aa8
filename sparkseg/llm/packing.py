"""Packing token sequences by power-of-two decomposition."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHED_PARTS = 500_000
BATCH_BYTES = 4_000_000

#: Where the tokenizer begins a new word without white space.
EDGES = r"(?i:'s|'t|'re|'ve|'m|'ll|'d)|[^\p{L}\p{N}\s\p{Z}\x{85}]+|\p{N}"
#: How the tokenizer cuts a lower-case text into words, if it has no character of ``UNUSUAL``.
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]+|_+)+")
#: Separators that only Python takes for white space, capitals whose lower case depends on their
#: neighbours, the long s, which passes for an s after an apostrophe, and numbers that are no decimal digits.
UNUSUAL = frozenset("\x1c\x1d\x1e\x1f\u0130\u03a3\u017f") | {
    chr(c) for c in range(sys.maxunicode) if unicodedata.category(chr(c)) in ("Nl", "No")
}


def byte_letters() -> dict[int, str]:
    """The visible character that byte-level vocabularies use for each byte.

    Printable bytes stand for themselves, the others for the characters from
    number 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class WordEncoder:
    """Token ids of whole texts for a lower-casing tokenizer that encodes word by word.

    A text is cut where the tokenizer cuts it, and each different part is
    encoded once and remembered, which saves most of the work on long runs of
    text. Texts with characters that the word pattern may not read as the
    tokenizer does go through the tokenizer whole, and so do texts with special
    tokens or with characters that are yet to be composed.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.letters = byte_letters()
        self.words: dict[str, list[int]] = {}
        self._forget()

    def _forget(self) -> None:
        if len(self.words) > CACHED_PARTS:
            self.words = {}
        self.rows: dict[str, int] = {}
        self.unusual = np.empty(0, bool)  # by row, like ``ends``
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _word(self, word: str) -> list[int]:
        ids = self.words.get(word)
        if ids is None:
            shown = word.encode().decode("latin-1").translate(self.letters)
            ids = self.words[word] = [t.id for t in self.tokenizer.model.tokenize(shown)]
        return ids

    def _part(self, part: str) -> list[int]:
        lower = part.lower()
        if part.isalpha() and part.isascii():
            return self._word(lower)
        return list(chain.from_iterable(map(self._word, WORDS.findall(lower))))

    def _learn(self, parts: list[str]) -> None:
        ids = [self._part(p) for p in parts]
        self.rows.update(zip(parts, range(len(self.rows), len(self.rows) + len(parts))))
        self.unusual = np.r_[self.unusual, [not UNUSUAL.isdisjoint(p) for p in parts]]
        self.ends = np.r_[self.ends, self.ends[-1] + np.cumsum([len(i) for i in ids])]
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(ids), np.uint32)]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text of a string array without nulls."""
        if len(self.rows) > CACHED_PARTS:
            self._forget()
        whole = [
            k for k, t in enumerate(texts.to_pylist()) if "<|" in t or not unicodedata.is_normalized("NFC", t)
        ]
        parts = pc.split_pattern(pc.replace_substring_regex(texts, EDGES, r" \0 "), " ")
        coded = parts.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [p for p in distinct if p not in self.rows]
        if new:
            self._learn(new)
        rows = np.fromiter(map(self.rows.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        starts = self.ends[rows]
        sizes = self.ends[rows + 1] - starts
        past = np.r_[0, np.cumsum(sizes)]
        ids = self.ids[np.repeat(starts - past[:-1], sizes) + np.arange(past[-1])]
        last = np.cumsum(pc.list_value_length(parts).to_numpy())
        out = np.split(ids, past[last][:-1])
        whole.extend(np.searchsorted(last, np.flatnonzero(self.unusual[rows]), side="right").tolist())
        for k in set(whole):
            out[k] = np.array(self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, np.uint32)
        return out


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to ``tokens``, largest first and none above ``longest``."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 2,
    longest: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut every document into sequences whose lengths are powers of two, up to ``longest``.

    A document's token ids, followed by ``end_id``, are cut into pieces of
    binary lengths, and every piece is a training sequence of its own: no
    sequence holds two documents and none needs padding. Sequences of one
    length form a bucket, from which a trainer draws its batches; sequence ids
    of a bucket lie together, and writing with ``partitionBy("length")``
    stores the buckets apart.

    Returns ``(id_col, start, length, ids, doc_tokens, sequence_id, offset)``:
    ``ids`` holds the piece's ids as little-endian unsigned 32-bit integers.
    A null or empty text is one sequence with ``end_id`` alone. Repeated rows
    are packed as often as they occur. ``tokenizer_file`` names a tokenizer
    that drops white space, readable on every worker; ``longest`` is a power
    of two.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        for batch in batches:
            texts, i = batch.column("text"), 0
            sizes = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
            while i < len(texts):
                past = sizes[i - 1] if i else 0
                j = max(i + 1, int(np.searchsorted(sizes, past + BATCH_BYTES)))
                at, start, length, ids, total = [], [], [], [], []
                for k, tokens in enumerate(encoder.encode(texts[i:j])):
                    data = np.append(tokens, np.uint32(end_id)).astype("<u4")
                    first = 0
                    for n in binary_lengths(len(data), longest):
                        at.append(i + k)
                        start.append(first)
                        length.append(n)
                        ids.append(data[first : first + n].tobytes())
                        total.append(len(data))
                        first += n
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(at)),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array(total, pa.int64()),
                    ],
                    ["id", "start", "length", "ids", "doc_tokens"],
                )
                i = j

    kind = rows.schema["id"].dataType.simpleString()
    pieces = rows.mapInArrow(run, f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint")
    bucket = F.log2("length").cast("bigint") * F.lit(1 << 56)
    return pieces.select(
        F.col("id").alias(id_col),
        "start",
        "length",
        "ids",
        "doc_tokens",
        (bucket + F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
    )
