"""Student-t maximum-likelihood fit and quantile for one return series.

Used inside grouped ``applyInPandas`` tasks (one symbol's returns at a time),
so it works on small NumPy arrays; no SciPy is needed.
"""

from __future__ import annotations

import math

import numpy as np

#: From here on the quantiles equal the normal ones to six digits.
MAX_DF = 1e6
MIN_DF = 0.5


def _loglik(x: np.ndarray, df: float, loc: float, scale: float) -> float:
    z = (x - loc) / scale
    n = x.size
    return float(n * (math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi) - math.log(scale))
                 - (df + 1) / 2 * np.sum(np.log1p(z * z / df)))


def _fit_fixed_df(x: np.ndarray, df: float, iters: int = 200) -> tuple[float, float]:
    """Location and scale for a fixed df by the EM (iteratively reweighted) updates."""
    loc = float(np.median(x))
    scale = float(np.std(x)) or 1e-12
    for _ in range(iters):
        z2 = ((x - loc) / scale) ** 2
        w = (df + 1) / (df + z2)
        new_loc = float(np.sum(w * x) / np.sum(w))
        new_scale = math.sqrt(float(np.sum(w * (x - new_loc) ** 2)) / x.size) or 1e-12
        if abs(new_loc - loc) <= 1e-12 * (1 + abs(loc)) and abs(new_scale - scale) <= 1e-12 * scale:
            loc, scale = new_loc, new_scale
            break
        loc, scale = new_loc, new_scale
    return loc, scale


def fit_t(x: np.ndarray) -> tuple[float, float, float]:
    """Maximum-likelihood (df, loc, scale). The profile likelihood over log(df) is
    maximised by golden-section search; df is capped, since it diverges on
    near-normal data."""
    x = np.asarray(x, dtype=float)
    lo, hi = math.log(MIN_DF), math.log(MAX_DF)
    g = (math.sqrt(5) - 1) / 2

    def prof(t: float) -> float:
        df = math.exp(t)
        loc, scale = _fit_fixed_df(x, df)
        return _loglik(x, df, loc, scale)

    a, b = lo, hi
    c, d = b - g * (b - a), a + g * (b - a)
    fc, fd = prof(c), prof(d)
    for _ in range(60):
        if fc > fd:
            b, d, fd = d, c, fc
            c = b - g * (b - a)
            fc = prof(c)
        else:
            a, c, fc = c, d, fd
            d = a + g * (b - a)
            fd = prof(d)
    df = math.exp((a + b) / 2)
    loc, scale = _fit_fixed_df(x, df)
    return df, loc, scale


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def _betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln) * _betacf(a, b, x) / a
    return 1.0 - math.exp(ln) * _betacf(b, a, 1.0 - x) / b


def t_cdf(t: float, df: float) -> float:
    x = df / (df + t * t)
    tail = 0.5 * _betainc(df / 2.0, 0.5, x)
    return tail if t < 0 else 1.0 - tail


def t_ppf(p: float, df: float) -> float:
    """Quantile of the standard t distribution, by bisection on the CDF."""
    if not 0.0 < p < 1.0:
        raise ValueError("probability must lie strictly between 0 and 1")
    lo, hi = -1.0, 1.0
    while t_cdf(lo, df) > p:
        lo *= 2.0
    while t_cdf(hi, df) < p:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-14 * max(1.0, abs(mid)):
            break
    return (lo + hi) / 2.0
