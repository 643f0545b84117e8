"""Per-series forecasting models, run inside Spark tasks.

Models take monthly series as NumPy arrays and return ``h`` forecasts, or
``None`` when the fit fails or is not finite. The methods follow published recipes: ARIMA by Hannan and Rissanen (1982)
two-stage least squares, an additive piecewise-linear trend with yearly
Fourier seasonality after Taylor and Letham (2018), and gradient-boosted
regression trees after Friedman (2001).
"""

from __future__ import annotations

import numpy as np


def _finite(x) -> np.ndarray | None:
    x = np.asarray(x, dtype=float)
    return x if x.size and np.all(np.isfinite(x)) else None


def _lstsq(X: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(X, y, rcond=None)[0]


def arima_212(y: np.ndarray, h: int, long_order: int = 4) -> np.ndarray | None:
    """ARIMA(2,1,2) with drift: first difference, then Hannan-Rissanen.

    An autoregression of ``long_order`` lags estimates the innovations; the
    ARMA(2,2) coefficients then come from one least-squares regression on
    lagged values and lagged innovations. Future innovations are zero.
    Shorter series than ``long_order + 9`` values give None.
    """
    y = np.asarray(y, dtype=float)
    x = np.diff(y)
    n = x.size
    p_long = long_order
    if n < p_long + 8:
        return None
    scale = np.std(x) or 1.0
    z = (x - x.mean()) / scale
    Xl = np.column_stack([np.ones(n - p_long)] + [z[p_long - k:n - k]
                                                  for k in range(1, p_long + 1)])
    a = _lstsq(Xl, z[p_long:])
    e = np.zeros(n)
    e[p_long:] = z[p_long:] - Xl @ a
    start = p_long + 2
    if n - start < 6:
        return None
    X = np.column_stack([np.ones(n - start), z[start - 1:n - 1], z[start - 2:n - 2],
                         e[start - 1:n - 1], e[start - 2:n - 2]])
    c, p1, p2, q1, q2 = _lstsq(X, z[start:])
    if not (p1 + p2 < 1 and p2 - p1 < 1 and abs(p2) < 1):
        return None
    zs, es = list(z), list(e)
    es[-1] = z[-1] - (c + p1 * z[-2] + p2 * z[-3] + q1 * e[-2] + q2 * e[-3])
    out = []
    for _ in range(h):
        nxt = c + p1 * zs[-1] + p2 * zs[-2] + q1 * es[-1] + q2 * es[-2]
        zs.append(nxt)
        es.append(0.0)
        out.append(nxt)
    steps = np.asarray(out) * scale + x.mean()
    return _finite(y[-1] + np.cumsum(steps))


def _season_design(month: np.ndarray) -> np.ndarray:
    """Yearly Fourier terms of the calendar month: a full 12-month pattern."""
    ang = 2 * np.pi * (month - 1) / 12.0
    cols = []
    for k in range(1, 7):
        cols.append(np.cos(k * ang))
        if k < 6:
            cols.append(np.sin(k * ang))
    return np.column_stack(cols)


def trend_seasonal(t: np.ndarray, month: np.ndarray, y: np.ndarray, h: int,
                   n_changepoints: int = 5, changepoint_penalty: float = 1.0
                   ) -> np.ndarray | None:
    """Additive piecewise-linear trend plus yearly seasonality, by ridge fit.

    ``t`` is the month index and ``month`` the calendar month of each
    observation. Changepoints sit evenly over the first 80% of the history
    and their slope changes carry an L2 penalty; seasonal terms carry a
    negligible one, so a series that is exactly linear plus a fixed
    12-month pattern is recovered exactly.
    """
    t = np.asarray(t, dtype=float)
    y = np.asarray(y, dtype=float)
    n = y.size
    if n < 4:
        return None
    t0, span = t[0], max(t[-1] - t[0], 1.0)
    ts = (t - t0) / span
    y_scale = np.mean(np.abs(y)) or 1.0
    ys = y / y_scale
    cps = np.linspace(0, 0.8, n_changepoints + 2)[1:-1]

    def design(tt, mm):
        hinge = [np.maximum(0.0, tt - c) for c in cps]
        return np.column_stack([np.ones_like(tt), tt, *hinge, _season_design(mm)])

    X = design(ts, np.asarray(month))
    pen = np.zeros(X.shape[1])
    pen[2:2 + cps.size] = changepoint_penalty
    pen[2 + cps.size:] = 1e-10
    A = X.T @ X + np.diag(pen)
    beta = np.linalg.solve(A, X.T @ ys)
    ft = t[-1] + np.arange(1, h + 1)
    fm = (np.asarray(month)[-1] - 1 + np.arange(1, h + 1)) % 12 + 1
    return _finite(design((ft - t0) / span, fm) @ beta * y_scale)


class BoostedTrees:
    """Least-squares gradient boosting of many small models at once.

    Model ``s`` learns from the first ``counts[s]`` rows of ``X[s]`` and ``y[s]``.
    Trees with the same number are grown together in stacked arrays, so the cost of
    a step is shared by all models. Rows and columns are sampled by tree number,
    row number and row count alone: a model comes out the same in any company.

    Each tree has ``2 ** depth`` leaves and its splits in heap order. A node that no
    split improves sends everything left.
    """

    def __init__(self, X: np.ndarray, y: np.ndarray, counts: np.ndarray, n_trees: int = 300, depth: int = 3,
                 learning_rate: float = 0.05, row_sample: float = 0.9, col_sample: float = 0.9,
                 seed: int = 42):
        models, rows, columns = X.shape
        used = np.arange(rows) < counts[:, None]
        X = np.where(used[:, :, None], X, np.inf)
        y = np.where(used, y, 0.0)
        self.depth, self.rate = depth, learning_rate
        self.base = np.cumsum(y, axis=1)[:, -1] / counts
        self.feature = np.zeros((n_trees, models, 2 ** depth - 1), np.int64)
        self.cut = np.full((n_trees, models, 2 ** depth - 1), np.inf)
        self.value = np.zeros((n_trees, models, 2 ** depth))

        self._order = np.argsort(X, axis=1, kind="stable")
        ranked = np.take_along_axis(X, self._order, axis=1)
        self._apart, self._between = ranked[:, 1:] > ranked[:, :-1], (ranked[:, 1:] + ranked[:, :-1]) / 2
        sampled = self._sampled_rows(counts, rows, n_trees, row_sample, seed)
        drawn = np.random.default_rng(seed).random((n_trees, columns)).argsort(axis=1)
        drawn = np.sort(drawn[:, :max(1, round(col_sample * columns))], axis=1)
        fitted = np.repeat(self.base[:, None], rows, axis=1)
        for tree in range(n_trees):
            weight = sampled[:, :, tree]
            leaf = self._grow(tree, X, (y - fitted) * weight, weight, drawn[tree])
            fitted += learning_rate * np.take_along_axis(self.value[tree], leaf, axis=1)

    @staticmethod
    def _sampled_rows(counts: np.ndarray, rows: int, n_trees: int, share: float, seed: int) -> np.ndarray:
        draws = np.random.default_rng(seed).random((rows, n_trees))
        sampled = np.zeros((len(counts), rows, n_trees))
        for n in np.unique(counts):
            rank = draws[:n].argsort(axis=0).argsort(axis=0)
            sampled[counts == n, :n] = rank < max(1, round(share * n))
        return sampled

    def _grow(self, tree: int, X: np.ndarray, residual: np.ndarray, weight: np.ndarray, columns: np.ndarray
              ) -> np.ndarray:
        """Grow one tree of every model; returns the leaf of each row."""
        models = np.arange(len(X))[:, None]
        order = self._order[:, :, columns]
        apart, between = self._apart[:, None, :, columns], self._between[:, :, columns]
        residuals = np.take_along_axis(residual[:, :, None], order, axis=1)[:, None]
        weights = np.take_along_axis(weight[:, :, None], order, axis=1)[:, None]
        node = np.zeros(residual.shape, np.int64)
        for level in range(self.depth):
            nodes = 1 << level
            inside = (np.take_along_axis(node[:, :, None], order, axis=1)[:, None]
                      == np.arange(nodes)[None, :, None, None])
            total = np.cumsum(residuals * inside, axis=2)
            count = np.cumsum(weights * inside, axis=2)
            left, total = total[:, :, :-1], total[:, :, -1:]
            n_left, count = count[:, :, :-1], count[:, :, -1:]
            n_right = count - n_left
            splits = apart & (n_left > 0) & (n_right > 0)
            gain = left ** 2 / np.maximum(n_left, 1) + (total - left) ** 2 / np.maximum(n_right, 1)
            gain = np.where(splits, gain - total ** 2 / np.maximum(count, 1), -np.inf)
            gain = gain.reshape(len(X), nodes, -1)
            best = gain.argmax(axis=2)
            row, column = np.divmod(best, len(columns))
            better = np.take_along_axis(gain, best[:, :, None], axis=2)[:, :, 0] > 1e-12
            here = slice(nodes - 1, 2 * nodes - 1)
            self.feature[tree, :, here] = columns[column]
            self.cut[tree, :, here] = np.where(better, between[models, row, column], np.inf)
            at = nodes - 1 + node
            value = X[models, np.arange(X.shape[1]), self.feature[tree][models, at]]
            node = 2 * node + (value > self.cut[tree][models, at])
        leaves = self.value.shape[2]
        place = (models * leaves + node).ravel()
        sums = np.bincount(place, residual.ravel(), len(X) * leaves)
        counts = np.bincount(place, weight.ravel(), len(X) * leaves)
        self.value[tree] = (sums / np.maximum(counts, 1)).reshape(len(X), leaves)
        return node

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """One prediction per model, from one row each. A missing value goes right at every split."""
        models = np.arange(len(rows))
        trees = np.arange(len(self.value))[:, None]
        node = np.zeros((len(self.value), len(rows)), np.int64)
        for level in range(self.depth):
            at = (1 << level) - 1 + node
            cut = self.cut[trees, models, at]
            value = rows[models, self.feature[trees, models, at]]
            node = 2 * node + ((value > cut) | (np.isnan(value) & np.isfinite(cut)))
        return self.base + self.rate * np.cumsum(self.value[trees, models, node], axis=0)[-1]


LAGS = (1, 2, 3, 12)
MIN_TRAINING_ROWS = 18


def lag_rows(mi: np.ndarray, y: np.ndarray, drivers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Training rows: lags of the calendar month k back, month, drivers; complete only."""
    at = mi - mi[0] + max(LAGS)
    by_month = np.full(at[-1] + 1, np.nan)
    by_month[at] = y
    X = np.column_stack([*(by_month[at - k] for k in LAGS), mi % 12 + 1, drivers]).astype(float)
    complete = np.isfinite(X).all(axis=1) & np.isfinite(y)
    return X[complete], np.asarray(y, dtype=float)[complete]


def boosted_forecasts(series: list[tuple[np.ndarray, np.ndarray, np.ndarray]], steps: list[int]
                      ) -> list[np.ndarray | None]:
    """Recursive forecasts of many series, each of (month numbers, values, drivers), fitted together.

    Predictions feed later lags, drivers are held flat. A series with fewer than 18
    complete rows gives None. A lag that falls on a missing month stays missing. A
    driver without a last value keeps the latest one it has.
    """
    rows = [lag_rows(*one) for one in series]
    fit = [i for i, (_, target) in enumerate(rows) if len(target) >= MIN_TRAINING_ROWS]
    out: list[np.ndarray | None] = [None] * len(series)
    if not fit:
        return out
    counts = np.array([len(rows[i][1]) for i in fit])
    X = np.zeros((len(fit), counts.max(), rows[fit[0]][0].shape[1]))
    y = np.zeros(X.shape[:2])
    for k, i in enumerate(fit):
        X[k, :counts[k]], y[k, :counts[k]] = rows[i]
    trees = BoostedTrees(X, y, counts)

    ahead = max(steps[i] for i in fit)
    known = np.full((len(fit), max(LAGS) + ahead), np.nan)
    for k, i in enumerate(fit):
        mi, values, _ = series[i]
        recent = mi > mi[-1] - max(LAGS)
        known[k, mi[recent] - mi[-1] + max(LAGS) - 1] = values[recent]
    last = np.array([series[i][0][-1] for i in fit])
    drivers = np.array([[next((v for v in column[::-1] if np.isfinite(v)), np.nan) for column in series[i][2].T]
                        for i in fit], dtype=float).reshape(len(fit), -1)
    for step in range(ahead):
        now = max(LAGS) + step
        known[:, now] = trees.predict(np.column_stack([*(known[:, now - k] for k in LAGS),
                                                       (last + step + 1) % 12 + 1, drivers]))
    for k, i in enumerate(fit):
        out[i] = _finite(known[k, max(LAGS):max(LAGS) + steps[i]])
    return out
