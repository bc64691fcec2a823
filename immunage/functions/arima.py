"""Regression with ARIMA(p, 1, q) errors for one series, in NumPy.

Used inside a grouped map: one call per series, whose length is bounded by its calendar.  The
fit differences target and regressor, starts from Hannan-Rissanen (1982) estimates (a long
autoregression supplies innovations, then one least-squares regression gives the ARMA terms)
and refines them by conditional least squares with damped Gauss-Newton steps.  Non-stationary
or non-invertible fits are rejected so the caller can fall back.
"""

from __future__ import annotations

import numpy as np


def _lagmat(v: np.ndarray, lags: int) -> np.ndarray:
    n = len(v)
    out = np.zeros((n, lags))
    for k in range(1, lags + 1):
        out[k:, k - 1] = v[:-k]
    return out


def _innovations(params: np.ndarray, dy: np.ndarray, dx: np.ndarray, p: int, q: int) -> np.ndarray:
    beta, phi, theta = params[0], params[1:1 + p], params[1 + p:1 + p + q]
    u = dy - beta * dx
    e = np.zeros_like(u)
    for t in range(len(u)):
        ar = sum(phi[i] * u[t - 1 - i] for i in range(p) if t - 1 - i >= 0)
        ma = sum(theta[j] * e[t - 1 - j] for j in range(q) if t - 1 - j >= 0)
        e[t] = u[t] - ar - ma
    return e


def _stable(coefs: np.ndarray, sign: float) -> bool:
    """Roots of 1 - sign * (c1 z + c2 z^2 + ...) lie outside the unit circle."""
    if len(coefs) == 0 or not np.any(coefs):
        return True
    poly = np.r_[1.0, -sign * np.asarray(coefs)][::-1]
    roots = np.roots(poly)
    return bool(np.all(np.abs(roots) > 1.0 + 1e-6))


def fit_arima_regression(y: np.ndarray, x: np.ndarray, p: int = 2, q: int = 2,
                         iterations: int = 50) -> np.ndarray | None:
    """Parameters [beta, phi_1..p, theta_1..q], or None when the fit fails or is unstable."""
    y, x = np.asarray(y, float), np.asarray(x, float)
    if len(y) < 3 * (p + q) + 8 or not (np.all(np.isfinite(y)) and np.all(np.isfinite(x))):
        return None
    dy, dx = np.diff(y), np.diff(x)
    sxx = float(dx @ dx)
    beta = float(dx @ dy) / sxx if sxx > 0 else 0.0
    u = dy - beta * dx
    m = min(max(p, q) + 6, len(u) // 3)
    A = _lagmat(u, m)[m:]
    ar_long, *_ = np.linalg.lstsq(A, u[m:], rcond=None)
    e = np.zeros_like(u)
    e[m:] = u[m:] - A @ ar_long
    start = m + q
    Z = np.hstack([dx[:, None], _lagmat(u, p), _lagmat(e, q)])[start:]
    init, *_ = np.linalg.lstsq(Z, dy[start:], rcond=None)
    params = init.copy()
    cost = float(np.sum(_innovations(params, dy, dx, p, q)[p:] ** 2))
    damping = 1e-3
    for _ in range(iterations):
        r = _innovations(params, dy, dx, p, q)[p:]
        J = np.zeros((len(r), len(params)))
        for k in range(len(params)):
            step = 1e-6 * max(1.0, abs(params[k]))
            bumped = params.copy()
            bumped[k] += step
            J[:, k] = (_innovations(bumped, dy, dx, p, q)[p:] - r) / step
        g = J.T @ r
        H = J.T @ J
        improved = False
        for _ in range(10):
            delta = np.linalg.solve(H + damping * np.diag(np.diag(H) + 1e-12), -g)
            trial = params + delta
            trial_cost = float(np.sum(_innovations(trial, dy, dx, p, q)[p:] ** 2))
            if np.isfinite(trial_cost) and trial_cost < cost:
                params, cost, damping, improved = trial, trial_cost, max(damping / 3, 1e-9), True
                break
            damping *= 4
        if not improved or np.max(np.abs(delta)) < 1e-8:
            break
    if not np.all(np.isfinite(params)):
        return None
    if not _stable(params[1:1 + p], 1.0) or not _stable(params[1 + p:], -1.0):
        return None
    return params


def forecast_arima_regression(params: np.ndarray, y: np.ndarray, x: np.ndarray, x_future: np.ndarray,
                              p: int = 2, q: int = 2) -> np.ndarray:
    """Forecasts of y for the given future regressor values (future innovations are 0)."""
    y, x, x_future = np.asarray(y, float), np.asarray(x, float), np.asarray(x_future, float)
    dy, dx = np.diff(y), np.diff(x)
    beta, phi, theta = params[0], params[1:1 + p], params[1 + p:1 + p + q]
    e = list(_innovations(params, dy, dx, p, q))
    u = list(dy - beta * dx)
    dx_future = np.diff(np.r_[x[-1], x_future])
    level, out = y[-1], []
    for h in range(len(x_future)):
        ar = sum(phi[i] * u[-1 - i] for i in range(p))
        ma = sum(theta[j] * e[-1 - j] for j in range(q))
        u_next = ar + ma
        u.append(u_next)
        e.append(0.0)
        level = level + beta * dx_future[h] + u_next
        out.append(level)
    return np.asarray(out)


def ar1_with_constant(y: np.ndarray, steps: int) -> tuple[np.ndarray, str]:
    """AR(1) with a constant by least squares on the lagged series, else the last value."""
    y = np.asarray(y, float)
    if len(y) >= 3 and np.ptp(y[:-1]) > 0:
        x0, x1 = y[:-1], y[1:]
        phi = float(np.cov(x0, x1, bias=True)[0, 1] / np.var(x0))
        c = float(x1.mean() - phi * x0.mean())
        out, level = [], y[-1]
        for _ in range(steps):
            level = c + phi * level
            out.append(level)
        return np.asarray(out), "ar1"
    return np.full(steps, y[-1] if len(y) else np.nan), "last_value"


# --- a series' own past: ARMA on its differences, without a constant --------------------------


#: Largest partial autocorrelation; keeps roots off the unit circle by a margin that other programs accept too.
EDGE = 0.9995


def _from_partials(partials: np.ndarray) -> np.ndarray:
    """Stationary autoregressive coefficients for rows of partial autocorrelations between -1 and 1."""
    coefs = partials[:, :0]
    for k in range(partials.shape[1]):
        new = partials[:, k:k + 1]
        coefs = np.hstack([coefs - new * coefs[:, ::-1], new])
    return coefs


def arma_errors(ar: np.ndarray, ma: np.ndarray, d: np.ndarray) -> np.ndarray:
    """One-step errors of ``d`` for each row of coefficients; what lies before the first value counts as 0."""
    errors = np.repeat(d[None, :], len(ar), axis=0)
    for k in range(ar.shape[1]):
        errors[:, k + 1:] -= ar[:, k:k + 1] * d[None, :-k - 1]
    for t in range(1, len(d)):
        for k in range(min(t, ma.shape[1])):
            errors[:, t] -= ma[:, k] * errors[:, t - 1 - k]
    return errors


def fit_arma(d: np.ndarray, p: int = 2, q: int = 2, starts: int = 40, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Stationary and invertible coefficients with the least sum of squared errors.

    The coefficients are written by partial autocorrelations, so that every try is stationary and invertible.  A grid of
    them gives the best starts; all are refined side by side by damped Gauss-Newton steps, and the best one wins.
    """
    d = np.asarray(d, float) / np.max(np.abs(d))

    def errors(free: np.ndarray) -> np.ndarray:
        partials = np.tanh(free) * EDGE
        return arma_errors(_from_partials(partials[:, :p]), -_from_partials(partials[:, p:]), d)

    free = np.arctanh(np.array(np.meshgrid(*[[-0.95, -0.6, 0.0, 0.6, 0.95]] * (p + q))).reshape(p + q, -1).T)
    costs = (errors(free) ** 2).sum(axis=1)
    best = np.argsort(costs, kind="stable")[:starts]
    free, costs, damping = free[best], costs[best], np.full(len(best), 1e-2)
    for _ in range(rounds):
        now = errors(free)
        slopes = np.stack([(errors(free + 1e-6 * unit) - now) / 1e-6 for unit in np.eye(p + q)], axis=2)
        gram, gradient = slopes.transpose(0, 2, 1) @ slopes, np.einsum("snk,sn->sk", slopes, now)
        scale = np.maximum(np.einsum("skk->sk", gram), 1e-9)
        step = np.linalg.solve(gram + damping[:, None, None] * scale[:, :, None] * np.eye(p + q), -gradient[:, :, None])[:, :, 0]
        tried = np.clip(free + np.clip(step, -2, 2), -8, 8)
        new = (errors(tried) ** 2).sum(axis=1)
        better = new < costs
        free[better], costs[better] = tried[better], new[better]
        damping = np.where(better, damping / 4, np.minimum(damping * 5, 1e6))
    partials = np.tanh(free[[np.argmin(costs)]]) * EDGE
    return _from_partials(partials[:, :p])[0], -_from_partials(partials[:, p:])[0]


def forecast_own_past(x: np.ndarray, ar: np.ndarray, ma: np.ndarray, steps: int) -> np.ndarray:
    """``x`` continued by the recursion of its differences, with future errors 0."""
    d = np.diff(x)
    errors, d, out = arma_errors(ar[None], ma[None], d)[0].tolist(), d.tolist(), [float(x[-1])]
    for _ in range(steps):
        d.append(sum(a * v for a, v in zip(ar, d[::-1])) + sum(m * e for m, e in zip(ma, errors[::-1])))
        errors.append(0.0)
        out.append(out[-1] + d[-1])
    return np.array(out[1:])
