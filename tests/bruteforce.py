"""Exact reference arithmetic (rationals) for checking the distributed k-means."""

from fractions import Fraction as Fr
import math


def grid(num_colors=16):
    m = 1
    while m ** 3 < num_colors:
        m += 1
    d = max(1, 256 // m)
    lv = list(range(0, 256, d))
    return [(Fr(a, 256), Fr(b, 256), Fr(c, 256)) for a in lv for b in lv for c in lv]


def nearest(p, cents):
    best = None
    for k in sorted(cents):
        d = sum((a - b) ** 2 for a, b in zip(p, cents[k]))
        if best is None or d < best[0]:
            best = (d, k)
    return best[1], best[0]


def as_double(fr):
    return Fr(fr.numerator / fr.denominator) if fr.denominator < 2 ** 53 else Fr(float(fr))


def step(points, cents):
    members = {}
    for p in points:
        members.setdefault(nearest(p, cents)[0], []).append(p)
    new = {k: tuple(as_double(sum(q[i] for q in v) / len(v)) for i in range(3)) for k, v in members.items()}
    return new, {k: len(v) for k, v in members.items()}


def fit(points, steps=3, num_colors=16):
    cents = dict(enumerate(grid(num_colors)))
    counts = {}
    for _ in range(steps):
        cents, counts = step(points, cents)
    return cents, counts


def quantize(points, steps=3, num_colors=16):
    cents, _ = fit(points, steps, num_colors)
    out = []
    for p in points:
        k, _ = nearest(p, cents)
        out.append((k,) + tuple(math.floor(c * 1000) for c in cents[k]))
    return out
