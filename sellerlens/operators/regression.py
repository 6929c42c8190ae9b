"""Per-series numerical helpers of the diagnostics: least squares, the augmented
Dickey-Fuller statistic with MacKinnon's (1994) p-value, and the Durbin-Levinson recursion.
"""

from __future__ import annotations

import math

import numpy as np

Z95 = 1.959964

# MacKinnon (1994) response-surface coefficients for the ADF test with a constant
# and one series: statistic bounds, the switch point, and the small-p and large-p
# polynomial coefficients (lowest order first) of the normal-quantile fit.
ADF_C_TAU_MAX = 2.74
ADF_C_TAU_MIN = -18.83
ADF_C_TAU_STAR = -1.61
ADF_C_SMALLP = (2.1659, 1.4412, 0.038269)
ADF_C_LARGEP = (1.7339, 0.93202, -0.12745, -0.010368)


def norm_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def mackinnon_p(stat: float) -> float:
    """Approximate p-value of an ADF statistic, constant-only regression, one series."""
    if stat > ADF_C_TAU_MAX:
        return 1.0
    if stat < ADF_C_TAU_MIN:
        return 0.0
    coef = ADF_C_SMALLP if stat <= ADF_C_TAU_STAR else ADF_C_LARGEP
    return norm_cdf(sum(c * stat**i for i, c in enumerate(coef)))


def ols(X: np.ndarray, y: np.ndarray):
    """Least squares: coefficients, residual sum of squares and coefficient std errors."""
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    rss = float(resid @ resid)
    dof = max(len(y) - X.shape[1], 1)
    try:
        cov = np.linalg.inv(X.T @ X) * (rss / dof)
        se = np.sqrt(np.maximum(np.diag(cov), 0.0))
    except np.linalg.LinAlgError:
        se = np.full(X.shape[1], np.nan)
    return beta, rss, se


def adf(y: np.ndarray):
    """Augmented Dickey-Fuller test with a constant; lag chosen by AIC up to
    ``ceil(12 (n/100)^(1/4))``. Returns (statistic, p_value, used_lag, n_obs) or None."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 4 or np.all(y == y[0]):  # two coefficients and a variance need three differences
        return None
    maxlag = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), (n - 4) // 2)
    dy = np.diff(y)

    def design(p: int, start: int):
        rows = range(start, n - 1)
        X = np.array([[1.0, y[j], *[dy[j - i] for i in range(1, p + 1)]] for j in rows])
        return X, dy[start:]

    best_p, best_aic = 0, math.inf
    for p in range(maxlag + 1):
        X, target = design(p, maxlag)
        _, rss, _ = ols(X, target)
        m = len(target)
        aic = m * math.log(max(rss, 1e-300) / m) + 2 * X.shape[1]
        if aic < best_aic - 1e-12:
            best_p, best_aic = p, aic
    X, target = design(best_p, best_p)
    beta, _, se = ols(X, target)
    if not np.isfinite(se[1]) or se[1] == 0:
        return None
    stat = float(beta[1] / se[1])
    return stat, mackinnon_p(stat), best_p, len(target)


def durbin_levinson(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations from autocorrelations r_0..r_K (r_0 = 1)."""
    K = len(r) - 1
    out = np.empty(K + 1)
    out[0] = 1.0
    phi_prev = np.empty(0)
    for k in range(1, K + 1):
        num = r[k] - sum(phi_prev[j] * r[k - 1 - j] for j in range(k - 1))
        den = 1.0 - sum(phi_prev[j] * r[j + 1] for j in range(k - 1))
        pkk = num / den if den != 0 else math.nan
        phi_new = np.empty(k)
        for j in range(k - 1):
            phi_new[j] = phi_prev[j] - pkk * phi_prev[k - 2 - j]
        phi_new[k - 1] = pkk
        phi_prev = phi_new
        out[k] = pkk
    return out
