"""Least squares with an absorbed fixed effect and cluster-robust standard errors, for many fits at once.

Spark reduces the rows to the normal equations, whose size depends only on the number of regressors. The fixed effect
is partialled out level by level (Frisch-Waugh-Lovell), so it may have any number of levels and the result is exact
without iterating. A second pass sums each cluster's score for the sandwich estimator (Liang and Zeger 1986).
Rows stay sparse throughout: a factor adds one entry to a row, regardless of its cardinality.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cordonlens.runtime import (
    broadcast_if_small,
    create_literal_df,
    repartition_by_cores,
)

# With regressors scaled to unit norm, values below these tolerances are rounding error and are treated as zero.
_EIGENVALUE_TOLERANCE = 1e-11
_LOADING_TOLERANCE = 1e-13
_ERROR_TOLERANCE = 1e-9

_SOLUTION_SCHEMA = "coefs array<double>, identified array<boolean>, inverse array<array<double>>, n bigint, rank int"
_ESTIMATES_SCHEMA = "term int, cells bigint, coef double, se double, p_value double"


class Terms(NamedTuple):
    """A family of regressors with at most one non-zero value per row, such as the dummy variables of a factor.

    `index` is a SQL expression for the active regressor, from 0 to `count` - 1, or null if there is none. `value` is a
    SQL expression for its value.
    """

    count: int
    index: str
    value: str = "1"


@dataclass(frozen=True)
class Design:
    """A linear model specification, written as SQL expressions over the input columns.

    Attributes:
        outcome: The dependent variable. Rows where it is null are dropped.
        effects: The regressors whose coefficients are reported.
        controls: The other regressors.
        absorb: The key of the absorbed fixed effect, which also replaces the intercept.
        cluster: The key within which errors may be correlated. If omitted, standard errors are not estimated.
        small_sample: Whether the variance is scaled by (N - 1) / (N - K) as well as by G / (G - 1), for N
            observations, G clusters and a design of rank K.
        weight: The frequency weight: the number of observations a row represents, with their mean as its outcome.
        wide: Set this if a single level spans hundreds of regressors. Levels are then absorbed by matrix products, in
            one block per core instead of entry by entry, and the equations are solved on an executor, not the driver.
    """

    outcome: str
    effects: Terms
    controls: Sequence[Terms]
    absorb: str
    cluster: str | None = None
    small_sample: bool = True
    weight: str = "1"
    wide: bool = False

    @property
    def families(self) -> list[Terms]:
        """All columns of the augmented matrix [X y], in order."""
        return [self.effects, *self.controls, Terms(1, "0", self.outcome)]

    @property
    def width(self) -> int:
        return sum(family.count for family in self.families)


class _Solution(NamedTuple):
    """First-pass result for one fit. `inverse` holds only the effects' rows, and `rank` excludes absorbed levels."""

    coefs: list[float]
    identified: list[bool]
    inverse: list[list[float]]
    observations: int
    rank: int


class _SandwichVariance(NamedTuple):
    """Second-pass result for one effect, with its variance before any finite-sample correction."""

    clusters: int
    levels: int
    variance: float


def fit_least_squares(
    df: DataFrame, design: Design, by: Mapping[str, Sequence] | None = None
) -> DataFrame:
    """Fit the design separately for each combination of the column values listed in `by`.

    Returns the `by` columns, `term` (the index among the effects), `cells` (observations in the fit), `coef`, `se`
    and a two-sided normal `p_value`. Every combination and term has a row; values that cannot be estimated are null.

    `df` is scanned twice, and standard errors require all rows of a level in one partition. Pre-aggregate identical
    rows into weighted ones and materialize the result, so that a level's row count is bounded by its distinct regressor
    values rather than its number of observations.
    """
    spark, by = df.sparkSession, by or {}
    fit_keys = list(product(*by.values()))
    sparse_df = _build_sparse_rows(df, design, by)
    if design.cluster:
        sparse_df = repartition_by_cores(sparse_df, "level")
    solutions = _solve_all_fits(sparse_df, design)
    variances = (
        _compute_sandwich_variances(sparse_df, design, solutions)
        if design.cluster and solutions
        else {}
    )
    estimates = [
        (
            *keys,
            term,
            *_build_estimate_row(
                term,
                solutions.get(fit),
                variances.get((fit, term)),
                design.small_sample,
            ),
        )
        for fit, keys in enumerate(fit_keys)
        for term in range(design.effects.count)
    ]
    schema = StructType(
        [*(df.schema[name] for name in by), *StructType.fromDDL(_ESTIMATES_SCHEMA)]
    )
    return create_literal_df(spark, estimates, schema)


def _fit_index(by: Mapping[str, Sequence]) -> Column:
    """Return a row's index in the Cartesian product of the `by` values, or null if any of its values is not listed."""
    index = F.lit(0)
    for name, values in by.items():
        index = (
            index * len(values)
            + F.nullifzero(F.array_position(F.lit(list(values)), F.col(name)))
            - 1
        )
    return index.cast("int")


def _build_sparse_rows(
    df: DataFrame, design: Design, by: Mapping[str, Sequence]
) -> DataFrame:
    """Encode each row of [X y] as one column index `i<k>` and one value `x<k>` per family."""
    entries = []
    offsets = accumulate((family.count for family in design.families), initial=0)
    for k, (family, offset) in enumerate(zip(design.families, offsets)):
        entries.append(f"int({offset} + coalesce({family.index}, 0)) AS i{k}")
        entries.append(f"nvl2({family.index}, double({family.value}), 0) AS x{k}")
    return (
        df.withColumn("fit", _fit_index(by))
        .where(f"fit IS NOT NULL AND abs({design.outcome}) < double('infinity')")
        .selectExpr(
            "fit",
            f"{design.absorb} AS level",
            f"{design.cluster or 'true'} AS cluster",
            f"double({design.weight}) AS weight",
            *entries,
        )
    )


def _compute_cross_products(sparse_df: DataFrame, design: Design) -> DataFrame:
    """Compute each row's contributions to the upper triangle of [X y]'[X y]."""
    pairs = combinations_with_replacement(range(len(design.families)), 2)
    entries = ", ".join(
        f"struct(i{a} AS i, i{b} AS j, weight * x{a} * x{b} AS product)"
        for a, b in pairs
    )
    return sparse_df.selectExpr("fit", f"inline(array({entries}))")


def _sum_by_level(sparse_df: DataFrame, design: Design) -> DataFrame:
    """Compute the weighted sum `s` of each non-zero column `i` of [X y 1] per level. The last counts observations."""
    entries = [f"struct(i{k} AS i, x{k} AS x)" for k in range(len(design.families))]
    entries.append(f"struct({design.width} AS i, 1D AS x)")
    return (
        sparse_df.selectExpr(
            "fit", "level", "weight", f"inline(array({', '.join(entries)}))"
        )
        .where("x != 0")
        .groupBy("fit", "level", "i")
        .agg(F.expr("sum(weight * x) AS s"))
    )


def _absorbed_products_by_entry(sums: DataFrame, design: Design) -> DataFrame:
    """Compute the cross products explained by the level means: s s' / n for a level with n observations."""
    return (
        sums.groupBy("fit", "level")
        .agg(
            F.expr("collect_list(struct(i, s)) AS sums"),
            F.expr(f"sum(s) FILTER (WHERE i = {design.width}) AS n"),
        )
        .selectExpr("fit", "n", "sums", "inline(sums) AS (i, a)")
        .selectExpr("fit", "n", "i", "a", "inline(sums) AS (j, b)")
        .where("i <= j")
        .selectExpr("fit", "i", "j", "a * b / n AS product")
    )


def _absorbed_products_by_block(sums: DataFrame, design: Design) -> DataFrame:
    """Like `_absorbed_products_by_entry`, but with one matrix product per block of levels, summed in row bands."""
    num_cols = design.width + 1
    num_cores = sums.sparkSession.sparkContext.defaultParallelism
    band_size = math.ceil(num_cols / num_cores)

    def compute_gram_bands(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        level_idx, levels = pd.factorize(block["level"])
        dense = np.zeros((len(levels), num_cols))
        dense[level_idx, block["i"]] = block["s"]
        dense /= np.sqrt(dense[:, -1:])
        gram = np.triu(dense.T @ dense)
        return pd.DataFrame(
            [
                (key[0], start, gram[start : start + band_size].ravel())
                for start in range(0, num_cols, band_size)
            ]
        )

    def sum_bands(key: tuple, bands: pd.DataFrame) -> pd.DataFrame:
        products = sum(bands["products"]).reshape(-1, num_cols)
        i, j = np.nonzero(products)
        return pd.DataFrame(
            {"fit": key[0], "i": key[1] + i, "j": j, "product": products[i, j]}
        )

    blocks_df = sums.selectExpr(
        "fit", f"pmod(xxhash64(level), {num_cores}) AS block", "string(level)", "i", "s"
    )
    bands_df = blocks_df.groupBy("fit", "block").applyInPandas(
        compute_gram_bands, "fit int, top int, products array<double>"
    )
    return bands_df.groupBy("fit", "top").applyInPandas(
        sum_bands, "fit int, i int, j int, product double"
    )


def _solve_all_fits(sparse_df: DataFrame, design: Design) -> dict[int, _Solution]:
    """Aggregate and solve the normal equations of each fit (first pass)."""
    absorb_fn = (
        _absorbed_products_by_block if design.wide else _absorbed_products_by_entry
    )
    raw_df = _compute_cross_products(sparse_df, design).selectExpr(
        "fit", "i", "j", "product AS raw", "0D AS swept"
    )
    absorbed_df = absorb_fn(_sum_by_level(sparse_df, design), design).selectExpr(
        "fit", "i", "j", "0D AS raw", "product AS swept"
    )
    totals_df = (
        raw_df.union(absorbed_df)
        .groupBy("fit", "i", "j")
        .agg(F.expr("sum(raw) AS raw"), F.expr("sum(swept) AS swept"))
    )
    if not design.wide:
        return {
            int(fit): _solve_normal_equations(entries, design)
            for fit, entries in totals_df.toArrow().to_pandas().groupby("fit")
        }

    def solve(key: tuple, entries: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, *_solve_normal_equations(entries, design))])

    solutions_df = totals_df.groupBy("fit").applyInPandas(
        solve, f"fit int, {_SOLUTION_SCHEMA}"
    )
    return {fit: _Solution(*solution) for fit, *solution in solutions_df.collect()}


def _solve_normal_equations(entries: pd.DataFrame, design: Design) -> _Solution:
    """Solve one fit's normal equations by pseudo-inverse. Coefficients that load on the null space are unidentified."""
    raw, absorbed = np.zeros((2, design.width + 1, design.width + 1))
    i, j = entries["i"], entries["j"]
    raw[i, j] = raw[j, i] = entries["raw"]
    absorbed[i, j] = absorbed[j, i] = entries["swept"]
    # Both matrices are indexed by the columns of [X y 1].
    xx = (raw - absorbed)[:-2, :-2]
    xy = (raw - absorbed)[:-2, -2]
    num_obs = round(absorbed[-1, -1])

    norms = np.sqrt(raw.diagonal()[:-2])
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    eigenvalues, eigenvectors = np.linalg.eigh(xx * np.outer(scale, scale))
    is_nonzero = eigenvalues > _EIGENVALUE_TOLERANCE
    basis = eigenvectors[:, is_nonzero] * scale[:, None]
    inverse = (basis / eigenvalues[is_nonzero]) @ basis.T
    identified = (
        np.square(eigenvectors[:, ~is_nonzero]).sum(axis=1) < _LOADING_TOLERANCE
    )
    coefs = inverse @ xy
    effect_rows = slice(design.effects.count)
    return _Solution(
        coefs.tolist(),
        identified.tolist(),
        inverse[effect_rows].tolist(),
        num_obs,
        int(is_nonzero.sum()),
    )


def _compute_sandwich_variances(
    sparse_df: DataFrame, design: Design, solutions: Mapping[int, _Solution]
) -> dict[tuple, _SandwichVariance]:
    """Compute each effect's variance as the sum of squared cluster scores (second pass).

    A cluster's score is its sum of residual times leverage, both demeaned within their level. Each is the dot product
    of a row of [X y] and a vector: [-coefs 1] for the residual, and the effect's row of the inverse for the leverage.
    """
    vectors = [
        (fit, term, [*np.negative(solution.coefs), 1.0], [*inverse_row, 0.0])
        for fit, solution in solutions.items()
        for term, inverse_row in enumerate(solution.inverse)
    ]
    vectors_df = create_literal_df(
        sparse_df.sparkSession,
        vectors,
        "fit int, term int, r array<double>, l array<double>",
    )
    level_window = "OVER (PARTITION BY level, fit, term)"

    def dot_product(vector_col: str) -> str:
        return " + ".join(
            f"x{k} * {vector_col}[i{k}]" for k in range(len(design.families))
        )

    def demean(name: str) -> str:
        return f"({name} - sum(weight * {name}) {level_window} / sum(weight) {level_window})"

    totals_df = (
        sparse_df.join(broadcast_if_small(vectors_df), "fit")
        .selectExpr(
            "*", f"{dot_product('r')} AS residual", f"{dot_product('l')} AS leverage"
        )
        .selectExpr(
            "fit",
            "term",
            "cluster",
            f"weight * {demean('residual')} * {demean('leverage')} AS score",
            f"weight / sum(weight) {level_window} AS share_of_level",
        )
        .groupBy("fit", "term", "cluster")
        .agg(F.expr("sum(score) AS score"), F.expr("sum(share_of_level) AS levels"))
        .groupBy("fit", "term")
        .agg(
            F.count("*"),
            F.expr("bigint(rint(sum(levels)))"),
            F.expr("sum(score * score)"),
        )
    )
    return {
        (fit, term): _SandwichVariance(*sandwich)
        for fit, term, *sandwich in totals_df.collect()
    }


def _build_estimate_row(
    term: int,
    solution: _Solution | None,
    sandwich: _SandwichVariance | None,
    small_sample: bool,
) -> tuple:
    """Return the observation count, coefficient, standard error and p-value for one effect."""
    num_obs = solution.observations if solution else 0
    if not solution or not solution.identified[term]:
        return num_obs, None, None, None
    coef = float(solution.coefs[term])
    if not sandwich or sandwich.clusters < 2:
        return num_obs, coef, None, None

    variance = sandwich.variance * sandwich.clusters / (sandwich.clusters - 1)
    if small_sample:
        degrees_of_freedom = num_obs - solution.rank - sandwich.levels
        if degrees_of_freedom <= 0:
            return num_obs, coef, None, None
        variance *= (num_obs - 1) / degrees_of_freedom
    std_error = math.sqrt(variance)
    if std_error < _ERROR_TOLERANCE:
        return num_obs, coef, 0.0, None
    return num_obs, coef, std_error, math.erfc(abs(coef) / std_error / math.sqrt(2))
