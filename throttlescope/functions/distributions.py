"""Distribution functions for p-values, evaluated on already-aggregated statistics.

Spark reduces the data to a handful of numbers; these scalar functions turn them
into tail probabilities, by the published continued fractions and series of the
regularized incomplete beta and gamma functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

Z_975 = 1.959963984540054  # 0.975 quantile of the standard normal distribution


def normal_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def continued_fraction(term: Callable[[int], tuple[float, float]]) -> float:
    """The value of p1 / (q1 + p2 / (q2 + ...)) with ``term(k) = (pk, qk)``.

    It is evaluated from its last term backwards, with twice as many terms each time until the value stays.
    """
    depth, before = 16, math.nan
    while True:
        value = 0.0
        for k in range(depth, 0, -1):
            p, q = term(k)
            value = p / (q + value)
        if math.isclose(value, before, rel_tol=1e-14) or depth >= 1 << 22:
            return value
        depth, before = 2 * depth, value


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0 or x >= 1.0:
        return float(x >= 1.0)
    if x > (a + 1.0) / (a + b + 2.0):  # the fraction converges fast below the mean only
        return 1.0 - betainc(b, a, 1.0 - x)

    def term(k: int) -> tuple[float, float]:
        m, odd = divmod(k - 1, 2)
        if k == 1:
            return 1.0, 1.0
        if odd:
            return -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
        return m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), 1.0

    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / a * continued_fraction(term)


def t_sf(t: float, df: float) -> float:
    """P(T > t) for Student's t with ``df`` degrees of freedom."""
    if math.isinf(t):
        return 0.0 if t > 0 else 1.0
    tail = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return tail if t > 0 else 1.0 - tail


def t_two_sided_p(t: float, df: float) -> float:
    if math.isinf(t):
        return 0.0
    return min(1.0, betainc(df / 2.0, 0.5, df / (df + t * t)))


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t by bisection on the distribution function."""
    if df <= 0 or math.isnan(df):
        return float("nan")
    lo, hi = -1.0, 1.0
    while 1.0 - t_sf(lo, df) > p:
        lo *= 2.0
    while 1.0 - t_sf(hi, df) < p:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if 1.0 - t_sf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def f_cdf(f: float, d1: float, d2: float) -> float:
    """P(F <= f) for the F distribution with (d1, d2) degrees of freedom."""
    if f <= 0:
        return 0.0
    if math.isinf(f):
        return 1.0
    return betainc(d1 / 2.0, d2 / 2.0, d1 * f / (d1 * f + d2))


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(F >= f), from the complementary incomplete beta so small tails keep their precision."""
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def normal_two_sided_p(z: float) -> float:
    """2 min(Phi(z), 1 - Phi(z)), computed as erfc(|z| / sqrt 2) so small values do not vanish."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def gammainc_upper(a: float, x: float) -> float:
    """Regularized upper incomplete gamma function Q(a, x)."""
    if x <= 0:
        return 1.0
    scale = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x > a + 1.0:
        return scale * continued_fraction(lambda k: ((k - 1) * (a - k + 1) if k > 1 else 1.0, x - a + 2 * k - 1))
    parts, part, k = [], 1.0 / a, 0
    while part > 1e-17 * parts[0] if parts else True:
        parts.append(part)
        k += 1
        part *= x / (a + k)
    return max(0.0, 1.0 - scale * math.fsum(parts))


def chi2_sf(x: float, df: float) -> float:
    """Upper tail of the chi-square distribution."""
    return gammainc_upper(df / 2.0, x / 2.0)


def ks_p_value(lam: float) -> float:
    """Asymptotic two-sample Kolmogorov-Smirnov p-value 2 sum (-1)^(k-1) exp(-2 k^2 lam^2), in [0, 1]."""
    if lam <= 0:
        return 1.0
    total = 0.0
    for k in range(1, 100000):
        term = 2.0 * (-1.0) ** (k - 1) * math.exp(-2.0 * k * k * lam * lam)
        total += term
        if abs(term) < 1e-17:
            break
    return min(1.0, max(0.0, total))


def log_hypergeom(x: int, r1: int, c1: int, n: int) -> float:
    """log P(X = x) for the count in the first cell of a 2x2 table with fixed margins."""
    r2 = n - r1
    return (_log_choose(r1, x) + _log_choose(r2, c1 - x) - _log_choose(n, c1))


def _log_choose(n: int, k: int) -> float:
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)


def fisher_exact_p(a: int, b: int, c: int, d: int, rel: float = 1e-7) -> float:
    """Two-sided Fisher p-value: mass of tables no likelier than the observed one.

    Likelihood falls on both sides of the likeliest table, so those counted form two tails. Bisection finds where each
    begins, and it is summed outwards until its terms no longer matter.
    """
    r1, c1, n = a + b, a + c, a + b + c + d
    ends = max(0, r1 + c1 - n), min(r1, c1)
    limit = log_hypergeom(a, r1, c1, n) + math.log1p(rel)
    mode = min(ends[1], max(ends[0], (r1 + 1) * (c1 + 1) // (n + 2)))
    if log_hypergeom(mode, r1, c1, n) <= limit:
        return 1.0
    total = 0.0
    for step, end in zip((-1, 1), ends):
        inside, outside = 0, abs(end - mode) + 1  # distances from the mode: too likely, and in the tail or past the end
        while outside - inside > 1:
            middle = (inside + outside) // 2
            if log_hypergeom(mode + step * middle, r1, c1, n) <= limit:
                outside = middle
            else:
                inside = middle
        for distance in range(outside, abs(end - mode) + 1):
            part = math.exp(log_hypergeom(mode + step * distance, r1, c1, n))
            total += part
            if part <= 1e-18 * total:
                break
    return min(1.0, total)
