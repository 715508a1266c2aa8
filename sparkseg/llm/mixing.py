"""Mixing sources to target weights with the cube method of balanced sampling."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from math import ceil
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkseg.sources.writers import stored

EXACT = 1e-9  # a chance this near to 0 or 1 is decided
COLUMNS = "id {id}, check bigint, source string, size bigint, copies bigint, chance double, blocks bigint"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, ceiling: float) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row per source.

    The sources, by code point with null last, take the ``weights`` in turn
    and share ``share`` times the size of all. No target exceeds ``ceiling``
    times its source's size; what is cut off goes to the others by weight.
    Filling up to a common level per unit of weight gives the end of that
    redistribution directly: sources are visited in the order in which they
    reach their ceiling.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(ceiling))
    listed = sources.withColumn("weight", weight).withColumn("fills_at", full / F.col("weight"))
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = (total - F.coalesce(F.sum(full).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    listed = listed.withColumn("level", level).withColumn("is_full", F.col("fills_at") < F.col("level"))
    # the first source that does not fill up sees the level that holds for all after it
    common = F.first(F.when(~F.col("is_full"), F.col("level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    target = F.when(F.col("is_full"), full).otherwise(F.least(full, common * F.col("weight")))
    return listed.select("source", "source_size", "documents", target.alias("target"))


def flight(chances: np.ndarray, sizes: np.ndarray, draw: Random) -> np.ndarray:
    """Move chances to 0 or 1 while their sum and their size-weighted sum stay as they are.

    Three undecided units always leave a direction that changes neither sum.
    Moving along it as far as possible decides at least one of them; going
    forth or back at random keeps each unit's expected chance. At most two
    units stay undecided.
    """
    chance, size = chances.tolist(), sizes.tolist()
    held: list[int] = []
    for unit in range(len(chance)):
        if not EXACT < chance[unit] < 1 - EXACT:
            continue
        held.append(unit)
        if len(held) < 3:
            continue
        a, b, c = held
        move = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(move):
            move = (1, -1, 0)
        forth = back = float("inf")
        for unit_, m in zip(held, move):
            if m:
                up, down = (1 - chance[unit_]) / abs(m), chance[unit_] / abs(m)
                forth, back = min(forth, up if m > 0 else down), min(back, down if m > 0 else up)
        step = forth if draw.random() * (forth + back) < back else -back
        for unit_, m in zip(held, move):
            chance[unit_] += step * m
        held = [u for u in held if EXACT < chance[u] < 1 - EXACT]
    out = np.array(chance)
    out[out <= EXACT] = 0
    out[out >= 1 - EXACT] = 1
    return out


def landing(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Decide the few units that are left so that the total size changes least.

    What rounding them adds to or takes from the total is then made up for by
    the one exchange of a taken and an untaken unit that comes nearest to it.
    """
    left = np.flatnonzero((chances > 0) & (chances < 1))
    options = [np.array(p, float) for p in product((0, 1), repeat=len(left))]
    out = chances.copy()
    out[left] = min(options, key=lambda o: abs(float(((o - chances[left]) * sizes[left]).sum())))
    excess = float(((out - chances) * sizes).sum())
    taken, other = np.flatnonzero(out == 1), np.flatnonzero(out == 0)
    if len(taken) and len(other):
        other = other[np.argsort(sizes[other], kind="stable")]
        near = np.searchsorted(sizes[other], sizes[taken] - excess).clip(0, len(other) - 1)
        miss = np.abs(excess - (sizes[taken] - sizes[other[near]]))
        best = int(miss.argmin())
        if miss[best] < abs(excess):
            out[taken[best]], out[other[near[best]]] = 0, 1
    return out


def _decide(block: pd.DataFrame) -> pd.DataFrame:
    """One flight over a block; the landing too where the block is all that its source has left."""
    # large documents first, so those left at the end are small; the order is that of the rows' values
    block = block.sort_values(["size", "check", "id"], ascending=[False, True, True], ignore_index=True)
    chances, sizes = block["chance"].to_numpy(), block["size"].to_numpy()
    chances = flight(chances, sizes, Random(int(block["check"].sum() % (1 << 32))))
    if block["blocks"].iat[0] == 1:
        chances = landing(chances, sizes)
    return block.assign(chance=chances)


def _copies(
    docs: DataFrame,
    weights: Sequence[float],
    share: float,
    ceiling: float,
    block_rows: int,
    id_col: str,
    text_col: str,
    source_col: str,
) -> DataFrame:
    """``(id, check, source, size, copies, source_size, target)``, one row per row of ``docs``."""
    text, source = F.col(text_col), F.col(source_col).cast("string")
    sized = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("check"), source.alias("source"), word_count(text).alias("size")
    )
    sized = stored(sized, "mix_sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    targets = stored(source_targets(sources, weights, share, ceiling), "mix_targets")
    most = targets.agg(F.max("documents")).first()[0] or 0

    named = targets.withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(ceiling)))).otherwise(0.0)
    open_ = sized.join(named, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "check", "source", "size",
        F.floor(rate + EXACT).alias("copies"),
        F.greatest(rate - F.floor(rate + EXACT), F.lit(0.0)).alias("chance"),
        F.ceil(F.col("documents") / block_rows).cast("bigint").alias("blocks"),
    )
    schema = COLUMNS.format(id=sized.schema["id"].dataType.simpleString())
    decided, blocks = [], ceil(most / block_rows)
    while blocks:
        spot = F.pmod(F.xxhash64("id", "check", F.lit(len(decided))), F.col("blocks"))
        flown = open_.withColumn("spot", spot).groupBy("source", "spot").applyInPandas(
            lambda block: _decide(block.drop(columns="spot")), schema
        )
        flown = stored(flown, "mix_flight")
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(flown.where(~is_open))
        # each block leaves two documents at most
        open_ = flown.where(is_open).withColumn("blocks", F.ceil(2 * F.col("blocks") / block_rows).cast("bigint"))
        blocks = ceil(2 * blocks / block_rows) if blocks > 1 else 0
    if not decided:
        decided = [open_]
    rows = decided[0]
    for more in decided[1:]:
        rows = rows.union(more)
    rows = rows.withColumn("copies", (F.col("copies") + F.col("chance")).cast("bigint")).drop("chance", "blocks")
    return rows.join(named.drop("documents"), F.col("source").eqNullSafe(F.col("of"))).drop("of")


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    ceiling: float = 2.0,
    block_rows: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Targets per source are those of :func:`source_targets`. A source that is
    to be taken 1.3 times gives each document once for sure and once more with
    chance 0.3. Those chances are decided by the cube method, which keeps both
    the number of documents and the number of words at their expected totals:
    flights run over blocks of about ``block_rows`` documents of a source, the
    two documents that each leaves are flown again together, and only the
    last two of a source are rounded.

    Returns ``(id_col, size, source_size, target, taken)``, one row per row of
    ``docs``; sizes are words. The result depends on the rows alone, not on
    their order or partitions. A null source is a source of its own; documents
    without words take nothing; an empty table gives an empty one.
    """
    rows = _copies(docs, weights, share, ceiling, block_rows, id_col, text_col, source_col)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return rows.select(F.col("id").alias(id_col), "size", "source_size", "target", taken)


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    ceiling: float = 2.0,
    block_rows: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The rows of ``docs``, each as often as the mix of :func:`mix` takes it."""
    rows = _copies(docs, weights, share, ceiling, block_rows, id_col, text_col, source_col)
    # rows that are equal in id and text are told apart by a number
    chosen = rows.select(
        F.col("id").alias("of_id"), F.col("check").alias("of_check"), F.col("source").alias("of_source"), "copies",
        F.row_number().over(Window.partitionBy("id", "check", "source").orderBy("copies")).alias("of_number"),
    ).where("copies > 0")
    # the caller's columns travel in one struct, so that their names cannot clash
    marked = docs.select(
        F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("check"),
        F.col(source_col).cast("string").alias("source"),
    )
    marked = marked.withColumn("number", F.row_number().over(Window.partitionBy("id", "check", "source").orderBy("check")))
    same = (
        F.col("id").eqNullSafe(F.col("of_id")) & (F.col("check") == F.col("of_check"))
        & F.col("source").eqNullSafe(F.col("of_source")) & (F.col("number") == F.col("of_number"))
    )
    repeated = marked.join(chosen, same).select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("doc.*")
