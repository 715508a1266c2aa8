"""NumPy kernels for one image, applied inside Spark tasks to Arrow batches.

Images are ``(height, width, channels)`` arrays, row-major and channel-last,
the same order as the flat ``pixels`` and ``data`` columns.
"""

from __future__ import annotations

import numpy as np


def _axis_weights(src: int, dst: int):
    i = np.arange(dst, dtype=np.float64)
    u = np.clip((i + 0.5) * src / dst - 0.5, 0.0, src - 1)
    a = np.floor(u).astype(np.int64)
    b = np.minimum(a + 1, src - 1)
    return a, b, u - a


def bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resize without antialiasing; source coordinate ``(i+0.5)*S/T - 0.5``, clamped."""
    img = img.astype(np.float64)
    h, w = img.shape[:2]
    ay, by, fy = _axis_weights(h, out_h)
    ax, bx, fx = _axis_weights(w, out_w)
    fx = fx[None, :, None]
    fy = fy[:, None, None]
    top = (1 - fx) * img[ay][:, ax] + fx * img[ay][:, bx]
    bottom = (1 - fx) * img[by][:, ax] + fx * img[by][:, bx]
    return (1 - fy) * top + fy * bottom


def _triangle_matrix(src: int, dst: int) -> np.ndarray:
    """Resampling matrix (dst, src) of a triangle filter widened by the shrink factor."""
    scale = src / dst
    support = max(scale, 1.0)
    m = np.zeros((dst, src), dtype=np.float64)
    for i in range(dst):
        center = (i + 0.5) * scale
        lo = max(0, int(np.floor(center - support)))
        hi = min(src, int(np.ceil(center + support)) + 1)
        j = np.arange(lo, hi)
        wts = np.maximum(0.0, 1.0 - np.abs((j + 0.5 - center) / support))
        total = wts.sum()
        if total > 0:
            m[i, lo:hi] = wts / total
    return m


def antialiased(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Antialiased bilinear (triangle filter) resize, rounded back to uint8."""
    img = img.astype(np.float64)
    my = _triangle_matrix(img.shape[0], out_h)
    mx = _triangle_matrix(img.shape[1], out_w)
    out = np.einsum("yh,hwc->ywc", my, img)
    out = np.einsum("xw,ywc->yxc", mx, out)
    return np.clip(np.floor(out + 0.5), 0, 255).astype(np.uint8)


def rgb_to_hsv(rgb: np.ndarray):
    r, g, b = rgb[..., 0], rgb[..., 1], rgb[..., 2]
    mx = np.max(rgb, axis=-1)
    mn = np.min(rgb, axis=-1)
    d = mx - mn
    safe = np.where(d == 0, 1.0, d)
    h = np.where(
        mx == r, np.mod((g - b) / safe, 6.0), np.where(mx == g, (b - r) / safe + 2.0, (r - g) / safe + 4.0)
    )
    h = np.where(d == 0, 0.0, h / 6.0)
    s = np.where(mx == 0, 0.0, d / np.where(mx == 0, 1.0, mx))
    return np.mod(h, 1.0), s, mx


def hsv_to_rgb(h: np.ndarray, s: np.ndarray, v: np.ndarray) -> np.ndarray:
    h6 = np.mod(h, 1.0) * 6.0
    i = np.floor(h6)
    f = h6 - i
    p = v * (1 - s)
    q = v * (1 - s * f)
    t = v * (1 - s * (1 - f))
    i = i.astype(np.int64) % 6
    r = np.choose(i, [v, q, p, p, t, v])
    g = np.choose(i, [t, v, v, q, p, p])
    b = np.choose(i, [p, p, t, v, v, q])
    return np.stack([r, g, b], axis=-1)


def adjust_hue(img: np.ndarray, delta: float) -> np.ndarray:
    """Shift hue by ``delta`` (mod 1) in the hexcone HSV model; grey stays grey."""
    h, s, v = rgb_to_hsv(img)
    return hsv_to_rgb(np.mod(h + delta, 1.0), s, v)


def adjust_saturation(img: np.ndarray, factor: float) -> np.ndarray:
    """Scale saturation by ``factor``, clamped to [0, 1]."""
    h, s, v = rgb_to_hsv(img)
    return hsv_to_rgb(h, np.clip(s * factor, 0.0, 1.0), v)


def adjust_contrast(img: np.ndarray, factor: float) -> np.ndarray:
    """``(v - m_c) * factor + m_c`` with ``m_c`` the mean of channel c."""
    m = img.reshape(-1, img.shape[-1]).mean(axis=0)
    return (img - m) * factor + m


def augment(img: np.ndarray, mask: np.ndarray, flip_h: bool, flip_v: bool, k: int,
            delta: float, contrast: float, hue: float, saturation: float):
    """Flips, quarter turns and colour jitter in that order, clipped once at the end.

    Geometric steps move ``img`` (h, w, 3) and ``mask`` (h, w) together;
    colour steps touch only the image.
    """
    if flip_h:
        img, mask = img[:, ::-1], mask[:, ::-1]
    if flip_v:
        img, mask = img[::-1], mask[::-1]
    if k:
        img, mask = np.rot90(img, k, axes=(0, 1)), np.rot90(mask, k, axes=(0, 1))
    img = img + delta
    img = adjust_contrast(img, contrast)
    img = adjust_hue(img, hue)
    img = adjust_saturation(img, saturation)
    return np.clip(img, 0.0, 1.0), np.ascontiguousarray(mask)


def mask_from_cells(cells, h: int, w: int) -> np.ndarray:
    """Dense (h, w) int8 mask from row-major foreground cell indexes."""
    m = np.zeros(h * w, dtype=np.int8)
    if cells is not None and len(cells):
        m[np.asarray(cells, dtype=np.int64)] = 1
    return m.reshape(h, w)
