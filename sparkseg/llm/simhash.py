"""SimHash fingerprints and near-duplicate groups by exact bit distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkseg.llm.components import connected_components
from sparkseg.sources.writers import stored

BITS = 64
SEED = 42
TILE = 1024
LARGE = 16_384  # fingerprints of one key, from which on several tasks compare them


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Majority vote per bit over the hashes of all word shingles of a UTF-8 text.

    Words are separated by ASCII white space and A-Z are lower-cased. A text
    with fewer words than a shingle has one shingle, its whole word sequence;
    a text without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 16):  # the bit matrix of one block at a time
        block = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(texts: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(id, check, fingerprint)`` of a table ``(id, text, check)``, one row per row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(t, shingle_words) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            signed = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("check"), signed], ["id", "check", "fingerprint"]
            )

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, check bigint, fingerprint bigint")


def spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly what all pairs at most ``radius`` bits apart would connect.

    ``prints`` are distinct. Tiles of already reached fingerprints are
    compared with tiles of the others by exclusive-or and bit counts. Both are
    ordered by population count, and tiles whose counts differ by more than
    ``radius`` are skipped, since every differing bit changes the count by one.
    """
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    prints = prints[order]
    counts = np.bitwise_count(prints).astype(np.int64)
    rest = np.arange(len(prints))
    ends: list[tuple[np.ndarray, np.ndarray]] = []
    while len(rest) > 1:
        reached, rest = [rest[:1]], rest[1:]
        while reached and len(rest):
            front = reached.pop()
            tile, more = front[:TILE], front[TILE:]
            if len(more):
                reached.append(more)
            low, high = np.searchsorted(
                counts[rest], [counts[tile].min() - radius, counts[tile].max() + radius + 1]
            )
            taken = np.zeros(len(rest), bool)
            for i in range(low, high, TILE):
                others = rest[i : min(i + TILE, high)]
                near = np.bitwise_count(prints[tile][:, None] ^ prints[others][None, :]) <= radius
                hit = near.any(axis=0)
                if hit.any():
                    ends.append((prints[tile[near.argmax(axis=0)[hit]]], prints[others[hit]]))
                    taken[i : i + len(others)] = hit
            if taken.any():
                reached.append(np.sort(rest[taken]))
                rest = rest[~taken]
    if not ends:
        return prints[:0], prints[:0]
    return np.concatenate([a for a, _ in ends]), np.concatenate([b for _, b in ends])


def _block_keys(fingerprint: Column, radius: int) -> Column:
    """Keys of which two fingerprints at most ``radius`` bits apart share at least one.

    The bits are cut into ``radius + 3`` blocks. At most ``radius`` of them can
    differ, so three blocks agree; every choice of three blocks is one key.
    """
    blocks = radius + 3
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    keys = []
    for chosen in combinations(range(blocks), 3):
        mask = sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.xxhash64(F.lit(len(keys)), fingerprint.bitwiseAND(F.lit(signed).cast("bigint"))))
    return F.array(*keys)


def links(distinct_prints: DataFrame, radius: int) -> DataFrame:
    """``(a, b)`` links between distinct fingerprints at most ``radius`` bits apart.

    Fingerprints meet only where they share a key of :func:`_block_keys`, so
    the work follows the table and not its square, and no link is missed.
    Within a key the comparison is exact. Of the links inside a key only a
    spanning forest is returned: it connects the same fingerprints. The keys of
    large families are compared by several tasks, see :func:`_split_large_keys`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[starts, len(keys)])
            found = [spanning_links(prints[s : s + n], radius) for s, n in zip(starts[sizes > 1], sizes[sizes > 1])]
            ends = [np.concatenate([f[i] for f in found] or [prints[:0]]).view(np.int64) for i in (0, 1)]
            return pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["a", "b"])

        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.r_[keys, batch.column("key").to_numpy()]
            prints = np.r_[prints, batch.column("fingerprint").to_numpy().view(np.uint64)]
            # the last key of a batch may go on in the next one
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if cut:
                yield compared(keys[:cut], prints[:cut])
                keys, prints = keys[cut:], prints[cut:]
        if len(keys):
            yield compared(keys, prints)

    keyed = distinct_prints.select(
        F.explode(_block_keys(F.col("fingerprint"), radius)).alias("key"), "fingerprint"
    )
    keyed = _split_large_keys(keyed, radius)
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a bigint, b bigint").distinct()


def _split_large_keys(keyed: DataFrame, radius: int) -> DataFrame:
    """``keyed`` with each key of more than ``LARGE`` fingerprints replaced by keys for pairs of blocks.

    A block holds fingerprints of one population count, about ``LARGE`` / 2 at
    most. Only blocks whose counts differ by ``radius`` or less can hold
    links, and each such pair becomes a key, which both blocks are sent to.
    """
    large = stored(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LARGE).select("key"), "large_keys")
    if large.isEmpty():
        return keyed
    members = keyed.join(large, "key").withColumn("ones", F.bit_count("fingerprint"))
    counts = stored(members.groupBy("key", "ones").agg(F.ceil(F.count(F.lit(1)) / (LARGE // 2)).cast("int").alias("blocks")), "blocks")
    blocks = counts.select("key", "ones", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("place"))
    blocks = blocks.select("key", F.struct("ones", "place").alias("block"))
    pairs = blocks.join(blocks.withColumnRenamed("block", "other"), "key").where(F.abs(F.col("block.ones") - F.col("other.ones")) <= radius)
    pairs = pairs.select("key", "block", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("pair"))
    place = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int").alias("place")
    split = members.join(counts, ["key", "ones"]).select("key", F.struct("ones", place).alias("block"), "fingerprint").join(pairs, ["key", "block"])
    return keyed.join(large, "key", "left_anti").unionByName(split.select(F.col("pair").alias("key"), "fingerprint"))


def _grouped(docs: DataFrame, shingle_words: int, radius: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, check, fingerprint, root, first)``: ``root`` names a group, ``first`` is its least (id, check)."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("check"))
    prints = stored(fingerprints(texts, shingle_words), "simhash")
    # a plain minimum skips null ids, so they are named only where a group has no other
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "check"))
    classes = stored(prints.groupBy("fingerprint").agg(first.alias("first")), "simhash_classes")
    roots = connected_components(links(classes, radius)).withColumnRenamed("node", "fingerprint")
    classes = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = classes.groupBy("root").agg(F.min("first").alias("first"))
    groups = classes.select("fingerprint", "root").join(firsts, "root")
    return prints.join(groups, "fingerprint")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, fingerprint, component_id)``, one row per row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id that can be reached over links, the
    document's own included. Texts without words (null, empty, white space)
    have fingerprint zero and are linked like any other. Repeated rows give
    repeated results; a group that has only null ids has a null component.
    Other columns of ``docs`` play no part. An empty table gives an empty one.
    """
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0"))
    return _grouped(docs, shingle_words, radius, id_col, text_col).select(
        F.col("id").alias(id_col), hexadecimal.alias("fingerprint"), F.col("first.id").alias("component_id")
    )


def keep_one(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that stay when each near-duplicate group keeps one document.

    The document with the smallest id stays; among rows of that same id, the
    one whose text has the smallest hash, once. Columns are left as they are.
    """
    groups = _grouped(docs, shingle_words, radius, id_col, text_col)
    kept = groups.groupBy("root").agg(F.min("first").alias("first")).select(
        F.col("first.id").alias("kept_id"), F.col("first.check").alias("kept_check")
    )
    # the caller's columns travel in one struct, so that their names cannot clash
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("check"))
    found = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("check") == F.col("kept_check")), "left_semi")
    return found.dropDuplicates(["id", "check"]).select("doc.*")
