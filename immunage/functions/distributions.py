"""Distribution functions for test statistics, evaluated inside Arrow batches.

Spark has no incomplete beta or normal quantile, so p-values are computed by a pandas UDF on
rows that are already aggregated (one row per series and test).  The numeric routines are the
textbook ones: the regularised incomplete beta by Lentz's continued fraction, the normal
quantile by Wichura's algorithm AS 241, and Royston's (1995) Shapiro-Wilk approximation.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _betacf(a: float, b: float, x: float) -> float:
    tiny, eps = 1e-300, 1e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(r: float, n: float) -> float | None:
    """Two-sided p-value of a correlation r over n pairs: Student's t with n - 2 df."""
    if r is None or n is None or (isinstance(r, float) and math.isnan(r)) or n < 3:
        return None
    df = n - 2.0
    if abs(r) >= 1.0:
        return 0.0
    return betainc(df / 2.0, 0.5, 1.0 - r * r)


@F.pandas_udf(T.DoubleType())
def _corr_p_udf(r: pd.Series, n: pd.Series) -> pd.Series:
    out = [t_two_sided_p(float(rv), float(nv)) if pd.notna(rv) and pd.notna(nv) else None
           for rv, nv in zip(r, n)]
    return pd.Series(out, dtype="float64")


def correlation_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value for correlation ``r`` over ``n`` pairs (NULL when r is NULL)."""
    return F.when(r.isNull(), F.lit(None).cast("double")).otherwise(_corr_p_udf(r, n.cast("double")))


# --- normal distribution -------------------------------------------------------------------

def norm_cdf(x):
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def norm_ppf(p: float) -> float:
    """Normal quantile, Wichura (1988) algorithm AS 241 (PPND16)."""
    q = p - 0.5
    if abs(q) <= 0.425:
        r = 0.180625 - q * q
        num = (((((((2509.0809287301226727 * r + 33430.575583588128105) * r + 67265.770927008700853) * r
                   + 45921.953931549871457) * r + 13731.693765509461125) * r + 1971.5909503065514427) * r
                + 133.14166789178437745) * r + 3.387132872796366608)
        den = (((((((5226.495278852545925 * r + 28729.085735721942674) * r + 39307.89580009271061) * r
                   + 21213.794301586595867) * r + 5394.1960214247511077) * r + 687.1870074920579083) * r
                + 42.313330701600911252) * r + 1.0)
        return q * num / den
    r = p if q < 0 else 1.0 - p
    r = math.sqrt(-math.log(r))
    if r <= 5.0:
        r -= 1.6
        num = (((((((7.7454501427834140764e-4 * r + 0.0227238449892691845833) * r + 0.24178072517745061177) * r
                   + 1.27045825245236838258) * r + 3.64784832476320460504) * r + 5.7694972214606914055) * r
                + 4.6303378461565452959) * r + 1.42343711074968357734)
        den = (((((((1.05075007164441684324e-9 * r + 5.475938084995344946e-4) * r + 0.0151986665636164571966) * r
                   + 0.14810397642748007459) * r + 0.68976733498510000455) * r + 1.6763848301838038494) * r
                + 2.05319162663775882187) * r + 1.0)
    else:
        r -= 5.0
        num = (((((((2.01033439929228813265e-7 * r + 2.71155556874348757815e-5) * r + 0.0012426609473880784386) * r
                   + 0.026532189526576123093) * r + 0.29656057182850489123) * r + 1.7848265399172913358) * r
                + 5.4637849111641143699) * r + 6.6579046435011037772)
        den = (((((((2.04426310338993978564e-15 * r + 1.4215117583164458887e-7) * r + 1.8463183175100546818e-5) * r
                   + 7.868691311456132591e-4) * r + 0.0148753612908506148525) * r + 0.13692988092273580531) * r
                + 0.59983220655588793769) * r + 1.0)
    val = num / den
    return -val if q < 0 else val


# --- Shapiro-Wilk --------------------------------------------------------------------------

def _poly(coefs, x):
    """Evaluate c0 + c1 x + c2 x^2 + ... ."""
    out = 0.0
    for c in reversed(coefs):
        out = out * x + c
    return out


# Royston (1995) polynomial coefficients, lowest order first.
SW_C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
SW_C3 = [0.5440, -0.39978, 0.025054, -6.714e-4]
SW_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
SW_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_C6 = [-0.4803, -0.082676, 0.0030302]
SW_G = [-2.273, 0.459]


def shapiro_wilk(values) -> tuple[float | None, float | None]:
    """Shapiro-Wilk W and p-value for 3 <= n <= 5000; (None, None) otherwise or if constant."""
    x = np.sort(np.asarray(values, dtype=float))
    n = x.size
    if n < 3 or n > 5000 or x[-1] - x[0] == 0:
        return None, None
    nn2 = n // 2
    an = float(n)
    if n == 3:
        a = np.zeros(n)
        a[0], a[-1] = -math.sqrt(0.5), math.sqrt(0.5)
    else:
        m = np.array([norm_ppf((i - 0.375) / (an + 0.25)) for i in range(1, n + 1)])
        summ2 = float(np.sum(m * m))
        ssumm2 = math.sqrt(summ2)
        rsn = 1.0 / math.sqrt(an)
        a1 = _poly(SW_C1, rsn) - m[0] / ssumm2
        a = -m / ssumm2
        if n > 5:
            a2 = -m[1] / ssumm2 + _poly(SW_C2, rsn)
            fac = math.sqrt((summ2 - 2.0 * m[0] ** 2 - 2.0 * m[1] ** 2)
                            / (1.0 - 2.0 * a1 ** 2 - 2.0 * a2 ** 2))
            a = -m / fac
            a[0], a[1] = a1, a2
            a[-1], a[-2] = -a1, -a2
        else:
            fac = math.sqrt((summ2 - 2.0 * m[0] ** 2) / (1.0 - 2.0 * a1 ** 2))
            a = -m / fac
            a[0] = a1
            a[-1] = -a1
        a = -a
        a[:nn2] = -np.abs(a[:nn2])
        a[n - nn2:] = np.abs(a[n - nn2:])
        if n % 2 == 1:
            a[nn2] = 0.0
    xm = x - x.mean()
    ssq = float(np.sum(xm * xm))
    w = float(np.dot(a, x)) ** 2 / ssq
    w = min(w, 1.0)
    w1 = 1.0 - w
    if n == 3:
        pi6, stqr = 6.0 / math.pi, math.pi / 3.0
        p = max(0.0, pi6 * (math.asin(math.sqrt(w)) - stqr))
        return w, p
    if w1 <= 0:
        return w, 1.0
    if n <= 11:
        gamma = _poly(SW_G, an)
        yv = math.log(w1)
        if yv >= gamma:
            return w, 1e-99
        yv = -math.log(gamma - yv)
        mu = _poly(SW_C3, an)
        sigma = math.exp(_poly(SW_C4, an))
    else:
        xx = math.log(an)
        yv = math.log(w1)
        mu = _poly(SW_C5, xx)
        sigma = math.exp(_poly(SW_C6, xx))
    z = (yv - mu) / sigma
    return w, 0.5 * math.erfc(z / math.sqrt(2.0))
