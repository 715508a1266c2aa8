"""Column expressions for run-length-encoded (RLE) masks.

An RLE is a string of ``start length`` pairs. Starts are 1-based positions on
a canvas of ``height`` rows and ``width`` columns, numbered column-major:
position ``p`` is column ``p div height`` and row ``p mod height``. Everything
here is a built-in Spark expression, so it runs inside whole-stage code
generation or the JVM's lambda evaluator and never calls Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Side of the label canvas in pixels; labels are drawn on a 768 x 768 grid.
CANVAS_SIZE = 768

# Validation statuses of one label row, in the order in which they are tested.
STATUSES = ("null_id", "empty", "not_integer", "odd_tokens", "bad_length", "out_of_bounds", "ok")


def tokens(rle: Column) -> Column:
    """Tokens of an RLE split on runs of white space; null or blank gives []."""
    return F.regexp_extract_all(F.coalesce(rle, F.lit("")), F.lit(r"\S+"), 0)


def has_tokens(rle: Column) -> Column:
    """True when the RLE holds at least one token: the row labels a ship."""
    return F.coalesce(rle.rlike(r"\S"), F.lit(False))


# Expressions below are written as SQL text: Spark parses one string in a single
# call, where composing the same tree from Column objects costs one call per node.
_IS_INTEGER = "_x -> _x RLIKE '^-?[0-9]+$'"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _bounded_sql(tok: str, cap: int) -> str:
    """An integer token as a bigint clamped to ``[0, cap]``: negative tokens become 0
    and digit strings longer than 12 digits become ``cap``, so comparisons against
    the canvas size stay exact without overflow."""
    return (
        f"CASE WHEN {tok} LIKE '-%' THEN CAST(0 AS BIGINT) "
        f"WHEN length(regexp_replace({tok}, '^0+', '')) > 12 THEN CAST({cap} AS BIGINT) "
        f"ELSE least(try_cast({tok} AS BIGINT), CAST({cap} AS BIGINT)) END"
    )


def _pairs_sql(toks: str, total: int) -> str:
    """``array<struct<start, length>>`` of the complete token pairs, values clamped
    to ``[0, total + 1]``; an unpaired last token is ignored."""
    cap = total + 1
    start = _bounded_sql(f"element_at({toks}, 2 * _i + 1)", cap)
    length = _bounded_sql(f"element_at({toks}, 2 * _i + 2)", cap)
    return (
        f"CASE WHEN size({toks}) >= 2 THEN "
        f"transform(sequence(0, CAST(size({toks}) div 2 AS INT) - 1), "
        f"_i -> named_struct('start', {start}, 'length', {length})) "
        "ELSE CAST(array() AS array<struct<start:bigint,length:bigint>>) END"
    )


def runs_from_tokens(toks: str = "_tokens", height: int = CANVAS_SIZE, width: int = CANVAS_SIZE) -> Column:
    """Half-open position intervals ``array<struct<lo, hi>>`` from the token array in column ``toks``.

    ``toks`` names a column (see :func:`with_tokens`): the expression reads it
    once per token pair inside array lambdas, and Spark evaluates an outer
    expression referenced in a lambda again on every call.

    A row with a non-integer token covers nothing. Pairs with a start below 1,
    a length below 1 or a start past the canvas are dropped; a run past the
    end of the canvas is clipped. Runs are neither merged nor sorted.
    """
    total = height * width
    t = _quoted(toks)
    valid = f"filter({_pairs_sql(t, total)}, _p -> _p.start >= 1 AND _p.length >= 1 AND _p.start - 1 < {total})"
    as_runs = (
        f"transform({valid}, _p -> named_struct('lo', _p.start - 1, "
        f"'hi', least(_p.start - 1 + _p.length, CAST({total} AS BIGINT))))"
    )
    return F.expr(
        f"CASE WHEN forall({t}, {_IS_INTEGER}) THEN {as_runs} "
        "ELSE CAST(array() AS array<struct<lo:bigint,hi:bigint>>) END"
    )


def status_from_tokens(
    image_id: str = "image_id", toks: str = "_tokens", height: int = CANVAS_SIZE, width: int = CANVAS_SIZE
) -> Column:
    """Validation status of one label row from its token array; see :data:`STATUSES` for the order."""
    total = height * width
    t = _quoted(toks)
    ps = _pairs_sql(t, total)
    return F.expr(
        f"CASE WHEN {_quoted(image_id)} IS NULL THEN 'null_id' "
        f"WHEN size({t}) = 0 THEN 'empty' "
        f"WHEN NOT forall({t}, {_IS_INTEGER}) THEN 'not_integer' "
        f"WHEN size({t}) % 2 = 1 THEN 'odd_tokens' "
        f"WHEN exists({ps}, _p -> _p.length < 1) THEN 'bad_length' "
        f"WHEN exists({ps}, _p -> _p.start < 1 OR _p.start - 1 + _p.length > {total}) THEN 'out_of_bounds' "
        "ELSE 'ok' END"
    )


TOKENS = "_tokens"


def with_tokens(df: DataFrame, rle: str = "encoded_pixels", name: str = TOKENS) -> DataFrame:
    """Add the RLE's token array as a column, so later expressions read it instead of re-splitting.

    The extra projection is kept apart from its consumers: Spark does not
    inline an expensive expression into a projection that uses it more than once.
    """
    return df.withColumn(name, tokens(F.col(rle)))
