"""Exact PNG decoding into 8-bit RGB, run inside Spark tasks on Arrow batches.

A file *decodes completely* when it has the PNG signature, every chunk is
whole with a matching CRC, the IHDR is valid, the image data inflates to
exactly the expected scanlines with valid filter types, and the IEND chunk
is present. Anything else (empty, truncated, corrupt or non-PNG content)
raises :class:`DecodeError`.

Grey values are repeated in three channels and alpha is dropped, not
blended. 16-bit samples are rounded to 8 bits; 1, 2 and 4-bit grey is
scaled to 0..255.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Stored colour layout by PNG colour type.
KINDS = {0: "grey", 2: "rgb", 3: "rgb", 4: "grey_alpha", 6: "rgba"}
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}

# Adam7 passes: (x start, y start, x step, y step).
_ADAM7 = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


class DecodeError(ValueError):
    """The content is not a complete image this decoder can read."""


def _chunks(data: bytes):
    pos = len(SIGNATURE)
    while True:
        if pos + 8 > len(data):
            raise DecodeError("truncated chunk header")
        (n,) = struct.unpack(">I", data[pos : pos + 4])
        kind = data[pos + 4 : pos + 8]
        end = pos + 12 + n
        if end > len(data):
            raise DecodeError("truncated chunk")
        body = data[pos + 8 : pos + 8 + n]
        (crc,) = struct.unpack(">I", data[pos + 8 + n : end])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise DecodeError("bad chunk checksum")
        yield kind, body
        if kind == b"IEND":
            return
        pos = end


def _unfilter(raw: memoryview, rows: int, row_bytes: int, bpp: int) -> np.ndarray:
    """Undo the per-scanline filters of one image pass: (rows, row_bytes) uint8."""
    lines = np.frombuffer(raw, dtype=np.uint8).reshape(rows, row_bytes + 1)
    kinds = lines[:, 0]
    if kinds.max() > 4:
        raise DecodeError("bad filter type")
    if kinds.max() > 2:
        return _unfilter_diagonals(lines[:, 1:].reshape(rows, -1, bpp), kinds).reshape(rows, row_bytes)
    out = lines[:, 1:].copy()
    out[kinds == 1] = _sub(out[kinds == 1], bpp)
    for r in np.flatnonzero(kinds[1:] == 2) + 1:  # above the first line are zeros
        out[r] += out[r - 1]
    return out


def _unfilter_diagonals(x: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Undo any filters of (rows, pixels, bytes) values.

    A pixel needs its left, upper and upper left neighbours, so all pixels of
    one diagonal can be restored together.
    """
    rows, width, _ = x.shape
    out = np.zeros((rows + 1, width + 1, x.shape[2]), dtype=np.int16)
    for d in range(rows + width - 1):
        r = np.arange(max(0, d - width + 1), min(rows, d + 1))
        c = d - r
        left, up, corner = out[r + 1, c], out[r, c + 1], out[r, c]
        to_left, to_up, to_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
        nearest = np.where(to_up <= to_corner, up, corner)
        nearest = np.where((to_left <= to_up) & (to_left <= to_corner), left, nearest)
        guess = np.choose(kinds[r][:, None], [np.zeros_like(left), left, up, (left + up) >> 1, nearest])
        out[r + 1, c + 1] = (x[r, c] + guess) & 0xFF
    return out[1:, 1:].astype(np.uint8)


def _sub(lines: np.ndarray, bpp: int) -> np.ndarray:
    """Add up each line's bytes ``bpp`` apart, modulo 256."""
    rows, n = lines.shape
    padded = np.pad(lines, ((0, 0), (0, -n % bpp)))
    return np.cumsum(padded.reshape(rows, padded.shape[1] // bpp, bpp), axis=1, dtype=np.uint8).reshape(padded.shape)[:, :n]


def _samples(rows: np.ndarray, width: int, channels: int, depth: int) -> np.ndarray:
    """Scanline bytes to samples: (rows, width, channels), int32."""
    h = rows.shape[0]
    if depth == 8:
        return rows[:, : width * channels].reshape(h, width, channels).astype(np.int32)
    if depth == 16:
        v = rows[:, : width * channels * 2].reshape(h, -1).view(">u2").astype(np.int32)
        return v.reshape(h, width, channels)
    bits = np.unpackbits(rows, axis=1)[:, : width * channels * depth]
    bits = bits.reshape(h, width * channels, depth)
    weights = 1 << np.arange(depth - 1, -1, -1)
    return (bits * weights).sum(axis=2).reshape(h, width, channels).astype(np.int32)


def decode(data: bytes) -> tuple[str, np.ndarray]:
    """Decode PNG bytes to ``(kind, rgb)`` with ``rgb`` of shape (height, width, 3), uint8."""
    if not data:
        raise DecodeError("empty file")
    if not data.startswith(SIGNATURE):
        raise DecodeError("not a PNG file")
    header = palette = None
    idat = []
    seen_end = False
    for kind, body in _chunks(data):
        if kind == b"IHDR":
            if len(body) != 13:
                raise DecodeError("bad header")
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            seen_end = True
    if header is None or not seen_end or not idat:
        raise DecodeError("incomplete file")
    width, height, depth, ctype, comp, filt, interlace = header
    if width < 1 or height < 1 or ctype not in _CHANNELS or depth not in _DEPTHS[ctype]:
        raise DecodeError("unsupported header")
    if comp != 0 or filt != 0 or interlace not in (0, 1):
        raise DecodeError("unsupported header")
    if ctype == 3 and palette is None:
        raise DecodeError("missing palette")
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(idat)) + inflater.flush()
    except zlib.error as exc:
        raise DecodeError("corrupt image data") from exc
    if not inflater.eof:
        raise DecodeError("truncated image data")
    channels = _CHANNELS[ctype]
    bits = channels * depth
    bpp = max(1, bits // 8)
    passes = _ADAM7 if interlace else ((0, 0, 1, 1),)
    sizes = []
    for xs, ys, dx, dy in passes:
        pw = (width - xs + dx - 1) // dx if width > xs else 0
        ph = (height - ys + dy - 1) // dy if height > ys else 0
        sizes.append((pw, ph))
    expected = sum(ph * (1 + (pw * bits + 7) // 8) for pw, ph in sizes if pw and ph)
    if len(raw) != expected:
        raise DecodeError("wrong amount of image data")
    view = memoryview(raw)
    samples = np.zeros((height, width, channels), dtype=np.int32)
    offset = 0
    for (xs, ys, dx, dy), (pw, ph) in zip(passes, sizes):
        if not pw or not ph:
            continue
        row_bytes = (pw * bits + 7) // 8
        size = ph * (row_bytes + 1)
        rows = _unfilter(view[offset : offset + size], ph, row_bytes, bpp)
        samples[ys::dy, xs::dx] = _samples(rows, pw, channels, depth)
        offset += size
    if ctype == 3:
        if samples.max() >= len(palette):
            raise DecodeError("palette index out of range")
        rgb = palette[samples[..., 0]]
    else:
        if depth == 16:
            samples = (samples * 255 + 32767) // 65535
        elif depth < 8:
            samples = samples * (255 // ((1 << depth) - 1))
        colour = samples[..., :1] if ctype in (0, 4) else samples[..., :3]
        rgb = np.repeat(colour, 3, axis=2) if colour.shape[2] == 1 else colour
    return KINDS[ctype], np.ascontiguousarray(rgb, dtype=np.uint8)
