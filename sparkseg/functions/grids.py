"""Array expressions for row-major raster grids held in one array column.

A grid of ``h`` rows, ``w`` columns and ``c`` channels is a flat array with
the value of channel ``k`` at ``(y, x)`` at index ``(y*w + x)*c + k``. These
are index permutations and weighted lookups evaluated in the JVM; sizes may
be columns, so one expression serves grids of every shape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _axis(i: Column, src: Column, dst: int):
    """Source coordinate of target index i: a, b and the weight of b."""
    u = (i.cast("double") + 0.5) * src.cast("double") / F.lit(float(dst)) - 0.5
    u = F.least(F.greatest(u, F.lit(0.0)), (src - 1).cast("double"))
    a = F.floor(u).cast("int")
    b = F.least(a + 1, src - 1)
    return a, b, u - a


def bilinear(values: Column, h: Column, w: Column, out_h: int, out_w: int, channels: int = 1) -> Column:
    """Bilinear resize without antialiasing, edges clamped, as ``array<float>``.

    Target index i reads source coordinate ``(i+0.5)*S/T - 0.5`` on each axis.
    """
    c = channels

    def value(o):
        k = o % c
        p = F.floor(o / c).cast("int")
        y = F.floor(p / out_w).cast("int")
        x = p % out_w
        ay, by, fy = _axis(y, h, out_h)
        ax, bx, fx = _axis(x, w, out_w)

        def v(yy, xx):
            return F.element_at(values, (yy * w + xx) * c + k + 1).cast("double")

        top = (1 - fx) * v(ay, ax) + fx * v(ay, bx)
        bottom = (1 - fx) * v(by, ax) + fx * v(by, bx)
        return ((1 - fy) * top + fy * bottom).cast("float")

    return F.transform(F.sequence(F.lit(0), F.lit(out_h * out_w * c - 1)), value)


def permute(values: Column, n_cells: Column, channels: int, source_cell) -> Column:
    """Reorder cells: output cell p takes source cell ``source_cell(p)``, all channels."""
    c = channels
    return F.transform(
        F.sequence(F.lit(0), n_cells * c - 1),
        lambda o: F.element_at(values, source_cell(F.floor(o / c).cast("int")) * c + o % c + 1),
    )


def flip_h_source(h: Column, w: Column):
    """Source cell of output cell p for a left-right mirror of an h x w grid."""
    return lambda p: F.floor(p / w).cast("int") * w + (w - 1 - p % w)


def flip_v_source(h: Column, w: Column):
    """Source cell of output cell p for a top-bottom mirror of an h x w grid."""
    return lambda p: (h - 1 - F.floor(p / w).cast("int")) * w + p % w


def rotate_source(h: Column, w: Column, k: Column):
    """Source cell of output cell p after k anticlockwise quarter turns of an h x w grid.

    One turn sends (x, y) of an h x w grid to (y, w-1-x) of a w x h grid.
    """

    def src(p):
        ow = F.when(k % 2 == 0, w).otherwise(h)
        yo = F.floor(p / ow).cast("int")
        xo = p % ow
        x = F.when(k == 0, xo).when(k == 1, w - 1 - yo).when(k == 2, w - 1 - xo).otherwise(yo)
        y = F.when(k == 0, yo).when(k == 1, xo).when(k == 2, h - 1 - yo).otherwise(h - 1 - xo)
        return y * w + x

    return src


def flip_horizontal(values: Column, h: Column, w: Column, channels: int = 1) -> Column:
    """Value at (x, y) moves to (w-1-x, y)."""
    return permute(values, h * w, channels, flip_h_source(h, w))


def flip_vertical(values: Column, h: Column, w: Column, channels: int = 1) -> Column:
    """Value at (x, y) moves to (x, h-1-y)."""
    return permute(values, h * w, channels, flip_v_source(h, w))


def rotate_quarter(values: Column, h: Column, w: Column, k: Column, channels: int = 1) -> Column:
    """``k`` anticlockwise quarter turns (k in 0..3)."""
    return permute(values, h * w, channels, rotate_source(h, w, k))


def turned_size(h: Column, w: Column, k: Column):
    """Grid size after k quarter turns."""
    odd = k % 2 == 1
    return F.when(odd, w).otherwise(h), F.when(odd, h).otherwise(w)
