"""Student t and Fisher F tail probabilities and t quantiles, for test statistics.

They run as vectorised pandas UDFs over already-aggregated rows (one row per test or
group), so the numeric work happens on the executors and only on a handful of rows.
The regularised incomplete beta function is evaluated by its continued fraction
(modified Lentz method), which converges quickly for the arguments used here.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_TINY = 1e-300


def _betacf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_cdf(t: float, df: float) -> float:
    if t is None or df is None or not np.isfinite(t) or not df > 0:
        if t is not None and df is not None and df > 0 and np.isinf(t):
            return 1.0 if t > 0 else 0.0
        return float("nan")
    x = df / (df + t * t)
    tail = 0.5 * betainc(df / 2.0, 0.5, x)
    return 1.0 - tail if t > 0 else tail


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| > |t|), computed from the tail directly so tiny values keep their precision."""
    if t is None or df is None or not df > 0 or np.isnan(t):
        return float("nan")
    if np.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_upper_p(t: float, df: float) -> float:
    """P(T > t)."""
    if t is None or df is None or not df > 0 or np.isnan(t):
        return float("nan")
    if np.isinf(t):
        return 0.0 if t > 0 else 1.0
    half = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return half if t > 0 else 1.0 - half


def t_quantile(p: float, df: float) -> float:
    """Inverse of t_cdf by bisection on a bracket that always contains the answer."""
    if df is None or not df > 0 or not 0.0 < p < 1.0:
        return float("nan")
    lo, hi = -1.0, 1.0
    while t_cdf(lo, df) > p:
        lo *= 2.0
    while t_cdf(hi, df) < p:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(F > f) for F(d1, d2)."""
    if f is None or not np.isfinite(f) or not d1 > 0 or not d2 > 0:
        return float("nan")
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def _vec(fn, *cols: pd.Series) -> pd.Series:
    vals = [fn(*[None if pd.isna(v) else float(v) for v in row]) for row in zip(*cols)]
    out = pd.Series(vals, dtype="float64")
    return out.where(np.isfinite(out), None)


@F.pandas_udf(DoubleType())
def t_two_sided_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _vec(t_two_sided_p, t, df)


@F.pandas_udf(DoubleType())
def t_upper_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _vec(t_upper_p, t, df)


@F.pandas_udf(DoubleType())
def t_quantile_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    return _vec(lambda a, b: float("nan") if a is None or b is None else t_quantile(a, b), p, df)


@F.pandas_udf(DoubleType())
def f_sf_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _vec(lambda a, b, c: float("nan") if None in (a, b, c) else f_sf(a, b, c), f, d1, d2)
