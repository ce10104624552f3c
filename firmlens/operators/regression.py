"""Ordinary least squares on Spark.

Models of a whole table come from triangular factors: each task reduces its
rows to one, and factors merge into that of all rows, which NumPy solves.
Models of many groups come from two aggregations, for means and for centred
cross-products, and are solved on the executors.  Terms that are linear
combinations of earlier ones are reported with null statistics, as statistical
packages mark redundant terms.

Student t and F tail probabilities use the regularized incomplete beta
function, evaluated by its continued fraction.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, field

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlens.functions.util import null_if_nan

# Relative residual variance below which a predictor counts as redundant.
REDUNDANCY_TOLERANCE = 1e-10
# The same as a length, where orthogonal factors allow a closer look.
COLLINEAR_TOLERANCE = 1e-11
# Factors of tasks are merged in so many groups before they reach the driver.
MERGED_AT_ONCE = 64


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function ``I_x(a, b)``.

    Uses ``I_x(a, b) = x^a (1-x)^b / (a B(a, b)) * sum_n (a+b)_n / (a+1)_n x^n``
    on the side of the mean where the terms fall, and the symmetry
    ``I_x(a, b) = 1 - I_{1-x}(b, a)`` on the other.
    """
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - betainc(b, a, 1.0 - x)
    term = total = 1.0
    n = 0
    while term > 1e-17 * total:
        term *= x * (a + b + n) / (a + 1.0 + n)
        total += term
        n += 1
    scale = math.lgamma(a + b) - math.lgamma(a + 1.0) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    return math.exp(scale) * total


def t_two_sided_p(t: float, df: float) -> float | None:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if t is None or df <= 0 or not math.isfinite(t):
        return None if t is None or df <= 0 else 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_upper_p(f: float, d1: float, d2: float) -> float | None:
    """Upper-tail probability of the F distribution."""
    if f is None or d1 <= 0 or d2 <= 0:
        return None
    if not math.isfinite(f):
        return 0.0
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


@dataclass
class OlsModel:
    """A fitted least-squares model: coefficients plus the moments behind them."""

    target: str
    predictors: list[str]
    n: int
    estimates: dict[str, float | None]
    std_errors: dict[str, float | None]
    kept: list[str]
    ss_model: float
    ss_error: float
    ss_total: float
    dep_mean: float
    extra: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return len(self.kept)

    @property
    def df_error(self) -> int:
        return self.n - self.k - 1

    def prediction(self) -> Column:
        """Linear prediction as a column expression; null if a used
        predictor is null."""
        expr = F.lit(self.estimates["intercept"])
        for x in self.kept:
            expr = expr + F.lit(self.estimates[x]) * null_if_nan(F.col(x).cast("double"))
        return expr

    def coefficient_rows(self) -> list[tuple]:
        rows = []
        for term in ["intercept", *self.predictors]:
            est = self.estimates.get(term)
            se = self.std_errors.get(term)
            if est is None or se is None:
                rows.append((term, None, None, None, None))
                continue
            t = est / se if se > 0 else (math.copysign(math.inf, est) if est else None)
            p = t_two_sided_p(t, self.df_error) if t is not None else None
            rows.append((term, float(est), float(se), None if t is None else float(t), p))
        return rows

    def fit_stat_row(self) -> tuple:
        k, n, dfe = self.k, self.n, self.df_error
        mse = self.ss_error / dfe if dfe > 0 else None
        f = (self.ss_model / k) / mse if (k > 0 and mse) else None
        fp = f_upper_p(f, k, dfe) if f is not None else None
        r2 = self.ss_model / self.ss_total if self.ss_total > 0 else None
        adj = 1 - (1 - r2) * (n - 1) / dfe if (r2 is not None and dfe > 0) else None
        rmse = math.sqrt(mse) if mse is not None else None
        cv = 100.0 * rmse / self.dep_mean if (rmse is not None and self.dep_mean) else None
        return (n, k, self.ss_model, self.ss_error, self.ss_total, f, fp, r2, adj, rmse, self.dep_mean, cv)

    @property
    def r2(self) -> float | None:
        return self.ss_model / self.ss_total if self.ss_total > 0 else None


COEFFICIENT_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()), T.StructField("t_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType())])

FIT_STAT_FIELDS = [
    ("n", T.LongType()), ("k", T.IntegerType()), ("ss_model", T.DoubleType()),
    ("ss_error", T.DoubleType()), ("ss_total", T.DoubleType()), ("f_value", T.DoubleType()),
    ("f_p_value", T.DoubleType()), ("r2", T.DoubleType()), ("adj_r2", T.DoubleType()),
    ("root_mse", T.DoubleType()), ("dep_mean", T.DoubleType()), ("coeff_var", T.DoubleType())]


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with no null (or NaN) value in ``cols``."""
    return df.where(_complete(cols))


def _complete(cols: list[str]) -> Column:
    cond = None
    for c in cols:
        term = null_if_nan(F.col(c).cast("double")).isNotNull()
        cond = term if cond is None else cond & term
    return cond


@dataclass
class Factor:
    """Rows reduced to their number, column means, and a triangular factor
    whose cross-product is that of the centred columns."""

    n: int
    means: np.ndarray
    r: np.ndarray


def row_factor(x: np.ndarray) -> Factor:
    """Factor of some rows."""
    means = x.mean(0) if len(x) else np.zeros(x.shape[1])
    return Factor(len(x), means, np.linalg.qr(x - means, mode="r"))


def merged_factor(parts: list[Factor]) -> Factor:
    """Factor of all the parts' rows together.  Factors are stacked and made
    triangular again by orthogonal steps, so no precision is lost to squares."""
    parts = [p for p in parts if p.n] or parts[:1]
    n = sum(p.n for p in parts)
    means = sum(p.n * p.means for p in parts) / max(1, n)
    shifts = [np.sqrt(p.n) * (p.means - means) for p in parts]
    return Factor(n, means, np.linalg.qr(np.vstack([*[p.r for p in parts], *shifts]), mode="r"))


def ols_fit_many(df: DataFrame, specs: list[tuple[str, list[str]]],
                 where: Column | None = None) -> list[OlsModel]:
    """Least squares of each ``(target, predictors)`` in ``specs`` with an
    intercept, every model on its own complete rows of ``df`` (optionally
    restricted by ``where``).

    One pass serves all models: each task reduces its rows to a small
    triangular factor per model, and factors are merged, first in groups on
    the executors and then on the driver.  Predictors that are nearly combinations of
    others keep the precision that squared sums would lose.
    """
    data = df if where is None else df.where(where)
    used = sorted({c for t, xs in specs for c in [t, *xs]})
    data = data.select(*[null_if_nan(F.col(c).cast("double")).alias(c) for c in used])
    columns = [[used.index(c) for c in [*xs, t]] for t, xs in specs]
    schema = "part int, model int, factor binary"

    def as_table(part: int, factors: dict[int, Factor]):
        import pyarrow as pa

        packed = [np.concatenate([[f.n], f.means, f.r.ravel()]).tobytes() for f in factors.values()]
        return pa.record_batch({"part": pa.array([part] * len(factors), pa.int32()), "model": pa.array(list(factors), pa.int32()),
                                "factor": pa.array(packed, pa.binary())})

    def unpacked(model: int, packed: bytes) -> Factor:
        values, p = np.frombuffer(packed), len(columns[model])
        return Factor(int(values[0]), values[1 : p + 1], values[p + 1 :].reshape(-1, p))

    def reduced(batches):
        from pyspark import TaskContext

        held: dict[int, Factor] = {}
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
            for m, own in enumerate(columns):
                rows = x[:, own]
                new = row_factor(rows[~np.isnan(rows).any(1)])
                held[m] = merged_factor([held[m], new]) if m in held else new
        if held:
            yield as_table(TaskContext.get().partitionId() % MERGED_AT_ONCE, held)

    def merged(table):
        import pyarrow as pa

        parts = [unpacked(m, f) for m, f in zip(table["model"].to_pylist(), table["factor"].to_pylist())]
        first = table.slice(0, 1)
        return pa.Table.from_batches([as_table(first["part"][0].as_py(), {first["model"][0].as_py(): merged_factor(parts)})])

    # The functions are sent with this module's code, so workers need only NumPy and PyArrow.
    module = sys.modules[__name__]
    cloudpickle.register_pickle_by_value(module)
    try:
        found = data.mapInArrow(reduced, schema).groupBy("part", "model").applyInArrow(merged, schema).collect()
    finally:
        cloudpickle.unregister_pickle_by_value(module)

    models = []
    for m, (target, xs) in enumerate(specs):
        parts = [unpacked(m, r["factor"]) for r in found if r["model"] == m]
        whole = merged_factor(parts) if parts else Factor(0, np.zeros(0), np.zeros((0, 0)))
        models.append(_solve_factor(target, xs, whole))
    return models


def _solve_factor(target: str, predictors: list[str], whole: Factor) -> OlsModel:
    """The model behind the factor of its predictors and target, in this order."""
    terms = ["intercept", *predictors]
    if not whole.n:
        return OlsModel(target, predictors, 0, dict.fromkeys(terms), dict.fromkeys(terms), [], 0.0, 0.0, 0.0, float("nan"))
    x, y = whole.r[:, :-1], whole.r[:, -1]
    kept: list[int] = []
    basis = np.zeros((len(x), 0))
    for j in range(len(predictors)):
        left = x[:, j] - basis @ (basis.T @ x[:, j])
        left = left - basis @ (basis.T @ left)
        size = np.linalg.norm(left)
        if size > COLLINEAR_TOLERANCE * np.linalg.norm(x[:, j]) and size > 0:
            basis = np.column_stack([basis, left / size])
            kept.append(j)
    k, dfe = len(kept), whole.n - len(kept) - 1
    triangle = basis.T @ x[:, kept]
    inverse = np.linalg.inv(np.triu(triangle)) if k else np.zeros((0, 0))
    along = basis.T @ y
    b = inverse @ along
    off = y - basis @ along
    ss_model, ss_error, ss_total = float(along @ along), float(off @ off), float(y @ y)
    means = whole.means[:-1][kept]
    sigma = math.sqrt(ss_error / dfe) if dfe > 0 else None
    estimates, errors = dict.fromkeys(predictors), dict.fromkeys(predictors)
    for place, j in enumerate(kept):
        estimates[predictors[j]] = float(b[place])
        errors[predictors[j]] = None if sigma is None else float(sigma * np.linalg.norm(inverse[place]))
    estimates["intercept"] = float(whole.means[-1] - b @ means)
    errors["intercept"] = None if sigma is None else float(sigma * math.sqrt(1 / whole.n + np.linalg.norm(means @ inverse) ** 2))
    return OlsModel(target, predictors, whole.n, estimates, errors, [predictors[j] for j in kept],
                    ss_model, ss_error, ss_total, float(whole.means[-1]))


def ols_fit(df: DataFrame, target: str, predictors: list[str], where: Column | None = None) -> OlsModel:
    """Least squares of ``target`` on ``predictors`` with an intercept, on
    the complete rows of ``df`` (optionally restricted by ``where``), in one
    pass."""
    return ols_fit_many(df, [(target, predictors)], where)[0]


def _solve(target: str, predictors: list[str], n: int, means: np.ndarray, S: np.ndarray) -> OlsModel:
    syy = S[0, 0]
    sxx = S[1:, 1:]
    sxy = S[1:, 0]
    kept_idx: list[int] = []
    for j in range(len(predictors)):
        sjj = sxx[j, j]
        if sjj <= 0:
            continue
        if kept_idx:
            a = sxx[np.ix_(kept_idx, kept_idx)]
            c = sxx[kept_idx, j]
            resid = sjj - c @ np.linalg.solve(a, c)
        else:
            resid = sjj
        if resid > REDUNDANCY_TOLERANCE * sjj:
            kept_idx.append(j)
    estimates: dict[str, float | None] = {t: None for t in predictors}
    ses: dict[str, float | None] = {t: None for t in predictors}
    k = len(kept_idx)
    if k:
        a = sxx[np.ix_(kept_idx, kept_idx)]
        b = np.linalg.solve(a, sxy[kept_idx])
        ss_model = float(b @ a @ b)
        ss_error = float(max(syy - b @ sxy[kept_idx], 0.0))
    else:
        b = np.zeros(0)
        a = np.zeros((0, 0))
        ss_model, ss_error = 0.0, float(syy)
    mx = means[1:][kept_idx] if k else np.zeros(0)
    b0 = float(means[0] - (b @ mx if k else 0.0))
    dfe = n - k - 1
    sigma2 = ss_error / dfe if dfe > 0 else float("nan")
    ainv = np.linalg.inv(a) if k else np.zeros((0, 0))
    for pos, j in enumerate(kept_idx):
        estimates[predictors[j]] = float(b[pos])
        ses[predictors[j]] = float(math.sqrt(sigma2 * ainv[pos, pos])) if dfe > 0 else None
    estimates["intercept"] = b0
    var_b0 = sigma2 * (1.0 / n + (mx @ ainv @ mx if k else 0.0))
    ses["intercept"] = float(math.sqrt(var_b0)) if dfe > 0 else None
    return OlsModel(target, predictors, n, estimates, ses, [predictors[j] for j in kept_idx],
                    ss_model, ss_error, float(syy), float(means[0]))


def coefficients_frame(spark, models: list[tuple[dict, OlsModel]], label_fields: list[T.StructField],
                       extra_fields: list[T.StructField] | None = None, extra=None) -> DataFrame:
    """Coefficient table of several models; ``models`` pairs label values
    with a model.  ``extra(model)`` returns values for ``extra_fields``."""
    extra_fields = extra_fields or []
    rows = []
    for labels, m in models:
        for r in m.coefficient_rows():
            rows.append((*[labels[f.name] for f in label_fields], *r, *(extra(m) if extra else ())))
    schema = T.StructType([*label_fields, *COEFFICIENT_SCHEMA.fields, *extra_fields])
    return spark.createDataFrame(rows, schema)


def fit_stats_frame(spark, models: list[tuple[dict, OlsModel]], label_fields: list[T.StructField]) -> DataFrame:
    """ANOVA-style fit statistics of several models, one row each."""
    rows = [(*[labels[f.name] for f in label_fields], *m.fit_stat_row()) for labels, m in models]
    schema = T.StructType([*label_fields, *[T.StructField(nm, t) for nm, t in FIT_STAT_FIELDS]])
    return spark.createDataFrame(rows, schema)


def linear_score(coefficients: dict[str, float], intercept: float) -> Column:
    """Score rows with supplied constants: ``intercept + sum(c * x)``."""
    expr = F.lit(float(intercept))
    for name, c in coefficients.items():
        expr = expr + F.lit(float(c)) * F.col(name)
    return expr


def grouped_ols(df: DataFrame, group_cols, target: str, predictors: list[str],
                broadcast_rows: int = 200_000) -> DataFrame:
    """Least squares of ``target`` on ``predictors`` with an intercept, fitted
    separately within each group, for any number of groups.

    Uses each group's complete rows.  Per-group counts and means come from
    one aggregation (partial per task, so a group holding a third of the
    rows costs nothing extra); the means are joined back (broadcast when
    proven small) and a second aggregation sums the centred cross-products.
    Each group's small moment row is then solved on the executors with
    NumPy (``applyInPandas``), so nothing per group passes through the
    driver.  One row per group and term, in term order: estimate,
    std_error, t_value, p_value (classical, Student t) and n; a redundant
    term gets nulls.
    """
    from firmlens.operators.joins import broadcast_if_small

    g = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    names = [target, *predictors]
    p = len(names)
    data = complete_rows(df, names).select(*g, *[F.col(c).cast("double").alias(f"__x{i}")
                                                 for i, c in enumerate(names)])
    means = data.groupBy(*g).agg(F.count(F.lit(1)).alias("__n"),
                                 *[F.avg(f"__x{i}").alias(f"__m{i}") for i in range(p)])
    centred = data.join(broadcast_if_small(means, broadcast_rows), g)
    sums = centred.groupBy(*g).agg(*[
        F.sum((F.col(f"__x{i}") - F.col(f"__m{i}")) * (F.col(f"__x{j}") - F.col(f"__m{j}"))).alias(f"__s{i}_{j}")
        for i in range(p) for j in range(i, p)])
    moments = means.join(sums, g)

    group_fields = [moments.schema[c] for c in g]
    out_schema = T.StructType([*group_fields, *COEFFICIENT_SCHEMA.fields, T.StructField("n", T.LongType())])

    def solve(pdf):
        import pandas as pd

        rows = []
        for _, r in pdf.iterrows():
            n = int(r["__n"])
            means_ = np.array([r[f"__m{i}"] for i in range(p)], dtype=float)
            S = np.zeros((p, p))
            for i in range(p):
                for j in range(i, p):
                    S[i, j] = S[j, i] = r[f"__s{i}_{j}"]
            model = _solve(target, predictors, n, means_, S)
            for term in model.coefficient_rows():
                rows.append([*[r[c] for c in g], *term, n])
        return pd.DataFrame(rows, columns=[f.name for f in out_schema.fields])

    # The function is sent with this module's code, so workers need only NumPy and pandas.
    module = sys.modules[__name__]
    cloudpickle.register_pickle_by_value(module)
    try:
        return moments.groupBy(*g).applyInPandas(solve, out_schema)
    finally:
        cloudpickle.unregister_pickle_by_value(module)
