"""Holt-Winters models with period 24, one per meter and run date.

The numerical work is vectorised NumPy over a batch of series and the whole
parameter grid at once: a batch of G series of length n and K parameter
triples runs n steps on arrays of shape (G, K). Spark feeds the batches with
``mapInPandas`` (Arrow), so the fit scales with the number of series, and
everything around it - training rows, forecasts, scoring - stays in Spark.

Model (Winters 1960, multiplicative seasonality), series ``y[1..n]``, period m:

* centred average ``c[t] = (y[t-12]/2 + y[t-11] + ... + y[t+11] + y[t+12]/2) / 24``
  for ``t = 13 .. n-12`` (13..36 for two days);
* starting level ``l[0]`` and trend ``b[0]``: intercept and slope at ``t = 0``
  of the least-squares line through ``(t, c[t])``;
* starting season of hour ``(t-1) mod 24``: ``y[t] / c[t]`` for ``t = 13..36``,
  rescaled to mean 1;
* for ``t = 1..n``: ``l[t] = a*y[t]/s[t-m] + (1-a)(l[t-1]+b[t-1])``,
  ``b[t] = b*(l[t]-l[t-1]) + (1-b)*b[t-1]``, ``s[t] = g*y[t]/l[t] + (1-g)*s[t-m]``;
  the one-step error is ``y[t] - (l[t-1]+b[t-1])*s[t-m]``;
* the forecast of step h is ``(l[n] + h*b[n]) * s[n-m+1+(h-1) mod m]``.

The additive form subtracts the season where the multiplicative form divides
by it, adds it where that multiplies, and centres the starting season on 0.

Parameters ``(alpha, beta, gamma)`` are chosen on a grid, least by
``(round(sse, 6), alpha, beta, gamma)`` among triples with a finite sum of
squared errors. The unit cube around that point can then be searched further:
:func:`refine_continuous` by a bounded pattern search, :func:`refine_thousandths`
over multiples of 0.001 with a result that is fixed to the last digit.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERIOD = 24
GRID = (0.1, 0.3, 0.5, 0.7, 0.9)
# Series fitted together; the grid search holds about CHUNK * 125 * 24 doubles
# of seasonal state (about 50 MB), whatever size the Arrow batches have.
CHUNK = 2048
MULTIPLICATIVE, ADDITIVE = "multiplicative", "additive"

MODEL_SCHEMA = T.StructType([
    T.StructField("meter_id", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("gamma", T.DoubleType()),
    T.StructField("sse", T.DoubleType()),
    T.StructField("level", T.DoubleType()),
    T.StructField("trend", T.DoubleType()),
    T.StructField("season", T.ArrayType(T.DoubleType())),
])


# ------------------------------------------------------------------ NumPy core

def initial_state(Y: np.ndarray, period: int = PERIOD, seasonal: str = MULTIPLICATIVE):
    """Starting level, trend and season of each row of ``Y`` (shape (G, n)).

    Returns ``l0`` (G,), ``b0`` (G,) and ``s0`` (G, period) indexed by hour of
    the period, from a classical decomposition of the first two periods.
    """
    G, n = Y.shape
    half = period // 2
    idx = np.arange(half, 2 * period - half)                 # 0-based t-1 for t = 13..36
    c = np.empty((G, idx.size))
    for j, i in enumerate(idx):
        c[:, j] = (Y[:, i - half] / 2 + Y[:, i - half + 1:i + half].sum(axis=1)
                   + Y[:, i + half] / 2) / period
    t = (idx + 1).astype(float)
    tm = t.mean()
    cm = c.mean(axis=1)
    slope = ((t - tm) * (c - cm[:, None])).sum(axis=1) / ((t - tm) ** 2).sum()
    level0 = cm - slope * tm
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = Y[:, idx] / c if seasonal == MULTIPLICATIVE else Y[:, idx] - c
    season = np.empty((G, period))
    season[:, idx % period] = ratio
    if seasonal == MULTIPLICATIVE:
        with np.errstate(divide="ignore", invalid="ignore"):
            season = season / season.mean(axis=1, keepdims=True)
    else:
        season = season - season.mean(axis=1, keepdims=True)
    return level0, slope, season


def run_filter(Y: np.ndarray, A: np.ndarray, B: np.ndarray, C: np.ndarray,
               period: int = PERIOD, seasonal: str = MULTIPLICATIVE, init=None):
    """Run the smoothing recursions for parameter arrays A, B, C of shape (G, K).

    Returns ``sse`` (G, K), final level and trend (G, K) and the last period of
    seasonal factors (G, K, period) indexed by hour of the period. ``init``
    may pass the series' starting state from :func:`initial_state`.
    """
    G, n = Y.shape
    level0, trend0, season0 = init if init is not None else initial_state(Y, period, seasonal)
    K = A.shape[1]
    level = np.repeat(level0[:, None], K, axis=1)
    trend = np.repeat(trend0[:, None], K, axis=1)
    season = np.repeat(season0[:, None, :], K, axis=1).copy()
    sse = np.zeros((G, K))
    mult = seasonal == MULTIPLICATIVE
    with np.errstate(all="ignore"):
        for t in range(n):
            h = t % period
            y = Y[:, t][:, None]
            s_old = season[:, :, h]
            base = level + trend
            if mult:
                err = y - base * s_old
                new_level = A * (y / s_old) + (1 - A) * base
            else:
                err = y - (base + s_old)
                new_level = A * (y - s_old) + (1 - A) * base
            sse += err * err
            trend = B * (new_level - level) + (1 - B) * trend
            if mult:
                season[:, :, h] = C * (y / new_level) + (1 - C) * s_old
            else:
                season[:, :, h] = C * (y - new_level) + (1 - C) * s_old
            level = new_level
    return sse, level, trend, season


def grid_points(grid: Sequence[float] = GRID) -> np.ndarray:
    """Grid triples (alpha, beta, gamma) in ascending lexicographic order, (K, 3)."""
    return np.array(list(itertools.product(grid, grid, grid)), dtype=float)


def fit_grid(Y: np.ndarray, grid: Sequence[float] = GRID, period: int = PERIOD,
             seasonal: str = MULTIPLICATIVE) -> dict[str, np.ndarray]:
    """Best grid triple per series, least by (round(sse, 6), alpha, beta, gamma).

    Grid points come in ascending (alpha, beta, gamma) order, so the first
    minimum of the rounded error is the tie-break winner. Series with no finite
    error get NaN parameters.
    """
    P = grid_points(grid)
    G = Y.shape[0]
    A, B, C = (np.broadcast_to(P[:, k], (G, P.shape[0])) for k in range(3))
    sse, level, trend, season = run_filter(Y, A, B, C, period, seasonal)
    key = np.where(np.isfinite(sse), np.round(sse, 6), np.inf)
    best = np.argmin(key, axis=1)
    rows = np.arange(G)
    found = np.isfinite(key[rows, best])
    out = {
        "alpha": P[best, 0], "beta": P[best, 1], "gamma": P[best, 2],
        "sse": sse[rows, best], "level": level[rows, best], "trend": trend[rows, best],
        "season": season[rows, best, :],
    }
    for k in ("alpha", "beta", "gamma", "sse", "level", "trend"):
        out[k] = np.where(found, out[k], np.nan)
    out["season"] = np.where(found[:, None], out["season"], np.nan)
    out["found"] = found
    return out


def refine_continuous(Y: np.ndarray, start: dict[str, np.ndarray], period: int = PERIOD,
                      seasonal: str = MULTIPLICATIVE, step: float = 0.1,
                      tol: float = 1e-4, gain: float = 1e-9) -> dict[str, np.ndarray]:
    """Bounded derivative-free search of (alpha, beta, gamma) in [0, 1]^3.

    A compass (pattern) search per series, run for all series together: each
    round tries the six moves of size ``step`` along one axis, clipped to the
    unit cube, takes the best strictly improving one and doubles the step (up to
    the starting step), or halves the step when none improves, until the step
    is below ``tol``. A move must lower the error by at least ``gain`` of the
    starting error, so the search ends. It starts from the grid optimum, so the result is never
    worse than the grid's.
    """
    G = Y.shape[0]
    level0, trend0, season0 = initial_state(Y, period, seasonal)
    x = np.stack([start["alpha"], start["beta"], start["gamma"]], axis=1)
    ok = start["found"] & np.all(np.isfinite(x), axis=1)
    x = np.where(ok[:, None], x, 0.5)
    cur = np.where(ok, start["sse"], np.inf)
    steps = np.full(G, step)
    moves = np.concatenate([np.eye(3), -np.eye(3)])          # (6, 3)
    least = gain * (1 + cur)
    while (idx := np.flatnonzero(ok & (steps >= tol))).size:
        cand = np.clip(x[idx, None, :] + steps[idx, None, None] * moves[None], 0.0, 1.0)  # (g, 6, 3)
        sse, *_ = run_filter(Y[idx], cand[:, :, 0], cand[:, :, 1], cand[:, :, 2], period, seasonal,
                             init=(level0[idx], trend0[idx], season0[idx]))
        sse = np.where(np.isfinite(sse), sse, np.inf)
        j = np.argmin(sse, axis=1)
        best = sse[np.arange(idx.size), j]
        better = best < cur[idx] - least[idx]
        x[idx[better]] = cand[np.arange(idx.size), j][better]
        cur[idx[better]] = best[better]
        steps[idx] = np.where(better, np.minimum(steps[idx] * 2, step), steps[idx] / 2)
    return _at_point(Y, x, ok, (level0, trend0, season0), period, seasonal)


def refine_thousandths(Y: np.ndarray, start: dict[str, np.ndarray], period: int = PERIOD,
                       seasonal: str = MULTIPLICATIVE,
                       steps: Sequence[int] = (100, 50, 10, 5, 1)) -> dict[str, np.ndarray]:
    """Search (alpha, beta, gamma) over the multiples of 0.001 in [0, 1].

    From the grid optimum, each series moves to the best of the points in bounds
    that change every parameter by one step or not at all, until it stands on the
    best; then the next smaller step takes over. Best is least by
    ``(round(sse, 6), alpha, beta, gamma)``. That order falls with every move and the
    points are finite, so the search ends.
    """
    init = initial_state(Y, period, seasonal)
    ok = start["found"]
    x = np.stack([start["alpha"], start["beta"], start["gamma"]], axis=1)
    x = np.rint(np.where(ok[:, None], x, 0) * 1000).astype(int)
    moves = np.array(list(itertools.product((-1, 0, 1), repeat=3)))     # ascending, as ties are broken
    for step in steps:
        idx = np.flatnonzero(ok)
        while idx.size:
            cand = x[idx, None, :] + step * moves[None]                 # (g, 27, 3)
            A, B, C = np.moveaxis(np.clip(cand, 0, 1000) / 1000, 2, 0)
            sse, *_ = run_filter(Y[idx], A, B, C, period, seasonal, init=tuple(v[idx] for v in init))
            valid = np.isfinite(sse) & np.all((cand >= 0) & (cand <= 1000), axis=2)
            best = np.argmin(np.where(valid, np.round(sse, 6), np.inf), axis=1)
            moved = np.any(moves[best] != 0, axis=1)
            x[idx] = cand[np.arange(idx.size), best]
            idx = idx[moved]
    return _at_point(Y, x / 1000, ok, init, period, seasonal)


def _at_point(Y: np.ndarray, x: np.ndarray, ok: np.ndarray, init, period: int, seasonal: str) -> dict[str, np.ndarray]:
    """The models of the parameters ``x`` (G, 3), in the form :func:`fit_grid` returns."""
    sse, level, trend, season = run_filter(Y, x[:, :1], x[:, 1:2], x[:, 2:3], period, seasonal, init=init)
    out = {"alpha": x[:, 0], "beta": x[:, 1], "gamma": x[:, 2], "sse": sse[:, 0],
           "level": level[:, 0], "trend": trend[:, 0]}
    return {k: np.where(ok, v, np.nan) for k, v in out.items()} | {"season": season[:, 0, :], "found": ok}


def forecast_values(level, trend, season, horizon: int, seasonal: str = MULTIPLICATIVE):
    """Forecasts of steps 1..horizon, shape (G, horizon)."""
    h = np.arange(1, horizon + 1)
    s = season[:, (h - 1) % season.shape[1]]
    base = level[:, None] + h[None, :] * trend[:, None]
    return base * s if seasonal == MULTIPLICATIVE else base + s


# ------------------------------------------------------------- Spark wrappers

def _fit_batches(seasonal: str, grid: Sequence[float], refine: Callable | None):
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            n = len(pdf)
            out = pd.DataFrame({
                "meter_id": pdf["meter_id"], "run_date": pdf["run_date"], "status": pdf["status"],
                "alpha": np.nan, "beta": np.nan, "gamma": np.nan, "sse": np.nan,
                "level": np.nan, "trend": np.nan})
            season = [None] * n
            lengths = pdf["y"].map(lambda a: 0 if a is None else len(a)).to_numpy()
            fit_rows = np.flatnonzero((pdf["status"] == "ok").to_numpy() & (lengths == 2 * PERIOD))
            for lo in range(0, fit_rows.size, CHUNK):
                rows = fit_rows[lo:lo + CHUNK]
                Y = np.stack([np.asarray(pdf["y"].iat[i], dtype=float) for i in rows])
                res = fit_grid(Y, grid, PERIOD, seasonal)
                if refine:
                    res = refine(Y, res, PERIOD, seasonal)
                for k in ("alpha", "beta", "gamma", "sse", "level", "trend"):
                    out.loc[out.index[rows], k] = res[k]
                for j, i in enumerate(rows):
                    season[i] = res["season"][j].tolist() if res["found"][j] else None
                out.loc[out.index[rows[~res["found"]]], "status"] = "no_fit"
            out["season"] = season
            yield out
    return fit


def fit_models(groups: DataFrame, seasonal: str = MULTIPLICATIVE,
               grid: Sequence[float] = GRID, refine: Callable | None = None) -> DataFrame:
    """One model row per training group ``(meter_id, run_date, status, y)``.

    Groups that are not 'ok' pass through with null model columns. The fit runs
    in Arrow batches of many groups (``mapInPandas``), vectorised over groups and
    the parameter grid; it needs no shuffle of its own. ``refine`` searches on from the
    grid optimum (:func:`refine_continuous` or :func:`refine_thousandths`).
    """
    return (groups.select("meter_id", "run_date", "status", "y")
            .mapInPandas(_fit_batches(seasonal, tuple(grid), refine), MODEL_SCHEMA))


def forecast_steps(models: DataFrame, horizon: int = 2 * PERIOD,
                   seasonal: str = MULTIPLICATIVE, keep: Sequence[str] = ()) -> DataFrame:
    """``(meter_id, run_date, h, yhat)`` for steps 1..horizon of every 'ok' model.

    Pure Spark: each model row is exploded into its steps and the forecast is a
    column expression. ``keep`` names model columns to carry along, so callers
    need not join the steps back to the (once-fitted) models.
    """
    h = F.col("h")
    s = F.element_at(F.col("season"), ((h - 1) % PERIOD + 1).cast("int"))
    base = F.col("level") + h * F.col("trend")
    yhat = base * s if seasonal == MULTIPLICATIVE else base + s
    return (models.filter(F.col("status") == "ok")
            .select("meter_id", "run_date", "level", "trend", "season", *keep,
                    F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
            .select("meter_id", "run_date", h.cast("int").alias("h"), yhat.alias("yhat"), *keep))
