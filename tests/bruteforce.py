"""Plain-Python statements of the label semantics, used as test oracles.

They decode masks into explicit pixel sets, the slow obvious way, so the
interval algebra of the library can be checked against them.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

CANVAS = 768
TOTAL = CANVAS * CANVAS
_INT = re.compile(r"^-?[0-9]+$")


def tokens(rle):
    return [] if rle is None else rle.split()


def is_ship(rle):
    return len(tokens(rle)) > 0


def runs(rle, total=TOTAL):
    toks = tokens(rle)
    if not all(_INT.match(t) for t in toks):
        return []
    out = []
    for i in range(0, len(toks) - 1, 2):
        s, n = int(toks[i]), int(toks[i + 1])
        if s >= 1 and n >= 1 and s - 1 < total:
            out.append((s - 1, min(s - 1 + n, total)))
    return out


def pixels(rows, total=TOTAL):
    """image_id -> set of foreground positions."""
    masks = defaultdict(set)
    for image_id, rle in rows:
        if image_id is None or not is_ship(rle):
            continue
        for lo, hi in runs(rle, total):
            masks[image_id].update(range(lo, hi))
    return masks


def images(rows):
    return sorted({i for i, _ in rows if i is not None})


def ship_counts(rows):
    c = Counter()
    for i, r in rows:
        if i is not None:
            c[i] += 1 if is_ship(r) else 0
    return c


def intervals(positions):
    out = []
    for p in sorted(positions):
        if out and out[-1][1] == p:
            out[-1][1] = p + 1
        else:
            out.append([p, p + 1])
    return [tuple(x) for x in out]


def status(image_id, rle, total=TOTAL):
    toks = tokens(rle)
    if image_id is None:
        return "null_id"
    if not toks:
        return "empty"
    if not all(_INT.match(t) for t in toks):
        return "not_integer"
    if len(toks) % 2:
        return "odd_tokens"
    vals = [int(t) for t in toks]
    starts, lengths = vals[0::2], vals[1::2]
    if any(n < 1 for n in lengths):
        return "bad_length"
    if any(s < 1 or s - 1 + n > total for s, n in zip(starts, lengths)):
        return "out_of_bounds"
    return "ok"


def sample(i, n, size):
    return math.floor((2 * i + 1) * size / (2 * n))


def grid_truth(mask, h, w, height=CANVAS, width=CANVAS):
    out = []
    for y in range(h):
        for x in range(w):
            out.append(1 if sample(x, w, width) * height + sample(y, h, height) in mask else 0)
    return out
