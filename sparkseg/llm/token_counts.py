"""Token counts of whole texts, huge ones in overlapping chunks."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sparkseg.llm.packing import byte_letters

#: How byte-level vocabularies of this kind cut a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space between two characters that are no white space: a word begins there, whatever stands around.
STABLE = re.compile(r"(?<=\S) (?=\S)")
CHUNK = 100_000
OVERLAP = 200


class ByteEncoder:
    """Encodes with a byte-level BPE vocabulary from a tokenizer's JSON file.

    The file numbers its tokens in the order of their merges, as this encoder
    needs; special tokens in a text count as one token each.
    """

    def __init__(self, tokenizer_file: str) -> None:
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as file:
            told = json.load(file)
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        value = {letter: byte for byte, letter in byte_letters().items()}
        ranks = {
            bytes(value[c] for c in token): number
            for token, number in told["model"]["vocab"].items()
            if token not in self.special
        }
        self.encoding = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)

    @cached_property
    def lengths(self) -> np.ndarray:
        """Bytes of each token."""
        sizes = np.zeros(self.encoding.max_token_value + 1, np.int64)
        for token in range(len(sizes)):
            try:
                sizes[token] = len(self.encoding.decode_single_token_bytes(token))
            except KeyError:  # a number that the vocabulary leaves out
                continue
        return sizes

    def encode(self, text: str) -> list[int]:
        if any(s in text for s in self.special):
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)

    def starts(self, text: str) -> np.ndarray:
        """Where each token of ``text`` starts, in bytes."""
        sizes = self.lengths[self.encode(text)]
        return np.cumsum(sizes) - sizes


def count_tokens(text: str, encoder: ByteEncoder, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text``, encoded in chunks of ``chunk`` characters that overlap.

    Neighbouring chunks are spliced at a place in their overlap where both
    have a token start and the text itself proves that a word begins, so
    what stands on either side cannot change the other. If an overlap has no
    such place, it is doubled until it has, or until the text ends.
    """
    if len(text) <= chunk + overlap:
        return len(encoder.encode(text))
    total, begin = 0, 0
    while len(text) - begin > chunk + overlap:
        width, splice = overlap, None
        while splice is None and begin + chunk + width < len(text):
            left, right = text[begin : begin + chunk + width], text[begin + chunk : begin + chunk + 2 * width]
            left_starts, right_starts = encoder.starts(left), encoder.starts(right)
            # the first character of the right chunk has no neighbour, the last of the left one neither
            for place in (m.start() for m in STABLE.finditer(right, 1, width - 1)):
                at_right = len(right[:place].encode())
                at_left = len(left[: chunk + place].encode())
                k = int(np.searchsorted(left_starts, at_left))
                if left_starts[k] == at_left and at_right in right_starts:
                    splice = place
                    total += k
                    break
            width *= 2
        if splice is None:
            break
        begin += chunk + splice
    return total + len(encoder.encode(text[begin:]))


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_bytes, n_tokens, over_limit)``, one row per row of ``docs``.

    ``n_bytes`` is the length in UTF-8 and ``over_limit`` tells whether a text
    has more than ``limit`` tokens. Null and empty texts have none. The
    tokenizer's file must be readable on every worker.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = StructType([rows.schema["id"], StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(tokenizer_file)
        for batch in batches:
            texts = batch.column("text")
            counts = pa.array([count_tokens(t.as_py(), encoder) for t in texts], pa.int64())
            sizes = pa.compute.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, counts], ["id", "n_bytes", "n_tokens"])

    counted = rows.mapInArrow(run, schema)
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
