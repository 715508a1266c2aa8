"""Removal of passages that repeat across documents, by fixed-block anchors.

Each document is cut into blocks of half a window that do not overlap; these
are the index. Every run of as many words, at any place of any document,
probes it. A repeated window holds a whole block of the place it repeats, so
no repeat escapes. Places around hits are then extended and compared as whole
windows, and overlapping repeated windows join into maximal repeats.
"""

from __future__ import annotations

from itertools import compress
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 16 << 20  # of text that one task holds at once
BUCKET_BYTES = 48 << 20  # of text whose runs one task compares at once
KEY_BITS = 30  # of a run's hash inside its bucket; wrong hits are sorted out later
LONG_WORD = 64  # bytes, from which a word is hashed by itself
NO_ID = np.iinfo(np.int64).max
_LENGTHS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive entries, from hashes of half as many."""
    if n == 1 or len(hashes) < n:
        return hashes[: max(len(hashes) - n + 1, 0)]
    factor, half = np.uint64(0x9E3779B97F4A7C15), n // 2
    parts = _runs(hashes, half)
    out = _mix(parts[: len(parts) - half] * factor + parts[half:])
    return _mix(out[: len(hashes) - n + 1] * factor + hashes[n - 1 :]) if n % 2 else out


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some UTF-8 texts, and where each text's words begin and the last ones end.

    Words are separated by ASCII white space.
    """
    data = b" ".join([*texts, b" " * 8])
    letters = np.frombuffer(data, np.uint8)
    inside = (letters != 32) & ((letters < 9) | (letters > 13))
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    # eight bytes from any place on, as one number
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = _mix(sizes.astype(np.uint64))
    for first in range(0, LONG_WORD, 8):
        at = np.flatnonzero((sizes > first) & (sizes <= LONG_WORD)) if first else np.flatnonzero(sizes <= LONG_WORD)
        if len(at):
            hashes[at] = _mix(hashes[at] ^ (eight[starts[at] + first] & _LENGTHS[np.minimum(sizes[at] - first, 8)]))
    for i in np.flatnonzero(sizes > LONG_WORD):
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : starts[i] + sizes[i]])
    borders = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, borders)


class Part:
    """Some documents in order of id, each different row once, and the hashes of their words."""

    def __init__(self, table: pa.Table) -> None:
        ids, self.texts = table["id"].to_pylist(), table["text"].cast(pa.binary()).to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, self.texts[i]))
        self.rows: list[list[int]] = []  # of each document; repeated rows share one
        for i in order:
            last = self.rows[-1][0] if self.rows else None
            if last is not None and (ids[last], self.texts[last]) == (ids[i], self.texts[i]):
                self.rows[-1].append(i)
            else:
                self.rows.append([i])
        first = [r[0] for r in self.rows]
        self.ids = np.array([NO_ID if ids[i] is None else ids[i] for i in first], np.int64)
        self.hashes, self.borders = word_hashes([self.texts[i] for i in first])
        self.document = np.repeat(np.arange(len(first)), np.diff(self.borders))

    def starts(self, n: int) -> np.ndarray:
        """Places from which ``n`` words of one document follow."""
        places = np.arange(max(len(self.hashes) - n + 1, 0))
        return places[places + n <= self.borders[1:][self.document[: len(places)]]]

    def keys(self, block: int, bits: int) -> np.ndarray:
        """The leading bits of the hash of the ``block`` words from each place on."""
        return _runs(self.hashes, block) >> np.uint64(64 - bits)


def _firsts(values: np.ndarray) -> np.ndarray:
    """Where a sorted array takes a new value."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)


def _by_bucket(part: int, buckets: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row per bucket; ``buckets`` is sorted, and each column holds the bytes of its entries."""
    cuts = np.r_[_firsts(buckets), len(buckets)]
    found = {"bucket": buckets[cuts[:-1]].astype(np.int64), "part": np.full(len(cuts) - 1, part, np.int64)}
    for name, values in columns.items():
        found[name] = pa.array([values[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary())
    return pa.table(found)


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a column of bytes, and for each the row it comes from."""
    rows = [np.frombuffer(b, kind) for b in column.to_pylist()]
    return np.concatenate([np.zeros(0, kind), *rows]), np.repeat(np.arange(len(rows)), [len(r) for r in rows])


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, text, n_words, n_removed)``: every document without the passages that stand earlier.

    A word goes if it lies in ``window`` consecutive words of its document that
    also begin at an earlier place: in a document with a smaller id, or further
    ahead in the same one. All windows are judged on the given texts. The words
    that stay are joined by single spaces.

    Words are separated by ASCII white space and compared byte by byte. Null
    and empty texts have no words. Documents without an id come after all
    others, in a fixed order. Rows that repeat both id and text are one document
    and each get its result; different texts under one id are different
    documents, in order of text. Other columns play no part. An empty table gives an empty one.

    Texts are dealt into parts by hash. A passage with very many copies is sent
    on only once per part, so it makes no hot group, and copies are never
    paired. Windows count as equal if 96 bits of their hashes are.
    """
    block = (window + 1) // 2
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    parts = max(ceil(size / PART_BYTES), min(2 * cores, ceil(size / (1 << 20))), 1)
    spread = ceil(log2(max(size / BUCKET_BYTES, min(2 * cores, size / (1 << 20)), 1)))  # bits that name a bucket
    bits = spread + KEY_BITS

    def texts():
        """The documents by part; every use reads the same shuffled files."""
        part = F.pmod(F.xxhash64(F.coalesce("id", F.xxhash64("text"))), F.lit(parts)).alias("part")
        return rows.select(part, F.col("id").alias("id"), F.col("text").alias("text")).groupBy("part")

    def probes(table: pa.Table) -> pa.Table:
        part = Part(table)
        at = part.starts(block)
        indexed = (at - part.borders[part.document[at]]) % block == 0
        found = np.sort((part.keys(block, bits)[at] << np.uint64(2)) | indexed.astype(np.uint64))
        first = _firsts(found >> np.uint64(2))
        last = np.r_[first[1:], len(found)][: len(first)] - 1  # an indexed run is sorted behind its equals
        found = found[last] | ((last > first).astype(np.uint64) << np.uint64(1))
        return _by_bucket(table["part"][0].as_py(), found >> np.uint64(32), keys=found.astype(np.uint32))

    def hits(table: pa.Table) -> pa.Table:
        """The runs of each part that occur at two places, one of them a block of the index."""
        found, row = _joined(table["keys"], np.uint32)
        order = np.argsort(found, kind="stable")
        keys = found[order] >> 2
        first = _firsts(keys)
        count = np.diff(np.r_[first, len(keys)])
        marks = np.bitwise_or.reduceat(found[order] & 3, first) if len(first) else keys
        shared = np.zeros(len(found), bool)
        shared[order] = np.repeat((marks & 1 > 0) & ((count > 1) | (marks & 2 > 0)), count)
        chosen = (found[shared] >> 2).astype(np.uint64) | np.uint64(table["bucket"][0].as_py() << KEY_BITS)
        return _by_bucket(0, row[shared], keys=chosen).set_column(1, "part", table["part"].take(np.unique(row[shared]))).drop("bucket")

    def extended(table: pa.Table, replies: pa.Table) -> pa.Table:
        """Whole windows around the hits of a part, each different one at its first place."""
        if not table.num_rows or not replies.num_rows:
            return _by_bucket(0, np.zeros(0, np.int64), hashes=np.zeros(0), checks=np.zeros(0), ids=np.zeros(0))
        part = Part(table)
        hit = np.isin(part.keys(block, bits), _joined(replies["keys"], np.uint64)[0])
        past = np.r_[0, np.cumsum(hit)]
        at = part.starts(window)
        at = at[past[at + window - block + 1] > past[at]]
        hashes = _runs(part.hashes, window)[at]
        checks = (_runs(_mix(part.hashes + np.uint64(1)), window)[at] >> np.uint64(32)).astype(np.uint32)
        _, first = np.unique(hashes, return_index=True)
        hashes = hashes[first]
        buckets = hashes >> np.uint64(64 - spread) if spread else np.zeros(len(first), np.int64)
        return _by_bucket(table["part"][0].as_py(), buckets, hashes=hashes, checks=checks[first], ids=part.ids[part.document[at[first]]])

    def repeated(table: pa.Table) -> pa.Table:
        """The windows of each part that stand earlier in another part."""
        hashes, row = _joined(table["hashes"], np.uint64)
        checks, ids = _joined(table["checks"], np.uint32)[0], _joined(table["ids"], np.int64)[0]
        source = table["part"].to_numpy()
        order = np.lexsort((source[row], ids, checks, hashes))
        hashes, checks = hashes[order], checks[order]
        later = np.r_[False, (hashes[1:] == hashes[:-1]) & (checks[1:] == checks[:-1])][: len(order)]
        again = np.zeros(len(order), bool)
        again[order] = later
        found = np.zeros(len(order), np.uint64)
        found[order] = hashes
        return _by_bucket(0, row[again], hashes=found[again]).set_column(1, "part", table["part"].take(np.unique(row[again]))).drop("bucket")

    def kept(table: pa.Table, replies: pa.Table) -> pa.Table:
        part = Part(table)
        at = part.starts(window)
        hashes = _runs(part.hashes, window)[at]
        _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        again = np.isin(hashes, _joined(replies["hashes"], np.uint64)[0]) | (first[place] != np.arange(len(at)))
        change = np.zeros(len(part.hashes) + 1, np.int64)
        np.add.at(change, at[again], 1)
        np.add.at(change, at[again] + window, -1)
        stays = np.cumsum(change)[:-1] == 0
        out, n_words, n_removed = ([None] * table.num_rows for _ in range(3))
        for k, same in enumerate(part.rows):
            own = stays[part.borders[k] : part.borders[k + 1]]
            text = b" ".join(compress(part.texts[same[0]].split(), own))
            for i in same:
                out[i], n_words[i], n_removed[i] = text, len(own), len(own) - int(own.sum())
        return pa.table(
            {
                "id": table["id"],
                "text": pa.array(out, pa.binary()).cast(pa.string()),
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
            }
        )

    found = texts().applyInArrow(probes, "bucket bigint, part bigint, keys binary")
    found = found.groupBy("bucket").applyInArrow(hits, "part bigint, keys binary")
    found = texts().cogroup(found.groupBy("part")).applyInArrow(
        extended, "bucket bigint, part bigint, hashes binary, checks binary, ids binary"
    )
    found = found.groupBy("bucket").applyInArrow(repeated, "part bigint, hashes binary")
    found = texts().cogroup(found.groupBy("part")).applyInArrow(kept, "id bigint, text string, n_words bigint, n_removed bigint")
    return found.select(F.col("id").alias(id_col), "text", "n_words", "n_removed")
