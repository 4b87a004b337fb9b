"""Naive reference OLS implementation with a dummy variable for every level of every fixed effect."""

import math

import numpy as np
import pandas as pd

GROUPS = ("inside", "entering", "exiting")


def fit_dense_ols(
    y, treatments, fixed_effects, clusters=None, covariates=(), small_sample=True
) -> pd.DataFrame:
    """Estimate the effect of each column in `treatments`. Collinear columns are unidentified and yield NaN."""
    n_obs = len(y)
    estimates = pd.DataFrame(np.nan, range(len(treatments)), ["coef", "se", "p_value"])
    if n_obs:
        dummies = [
            pd.get_dummies(pd.Series(list(factor))).to_numpy()
            for factor in fixed_effects
        ]
        x = np.column_stack([*treatments, *covariates, *dummies]).astype(float)
        u, s, vt = np.linalg.svd(x, full_matrices=False)
        rank = int((s > 1e-8).sum())
        pseudoinverse = (vt[:rank].T / s[:rank]) @ u[:, :rank].T
        coefs = pseudoinverse @ np.asarray(y)
        residuals = np.asarray(y) - x @ coefs
        for term in np.flatnonzero(
            np.square(vt[:rank, : len(treatments)]).sum(axis=0) > 1 - 1e-9
        ):
            estimates.loc[term, "coef"] = coefs[term]
            if clusters is None:
                continue
            scores = (
                pd.Series(pseudoinverse[term] * residuals)
                .groupby(np.asarray(clusters))
                .sum()
            )
            if len(scores) > 1 and (n_obs > rank or not small_sample):
                correction = (
                    len(scores)
                    / (len(scores) - 1)
                    * ((n_obs - 1) / (n_obs - rank) if small_sample else 1)
                )
                std_error = math.sqrt(correction * np.square(scores).sum())
                p_value = (
                    math.erfc(abs(coefs[term]) / std_error / math.sqrt(2))
                    if std_error > 1e-10
                    else np.nan
                )
                estimates.loc[term, ["se", "p_value"]] = std_error, p_value
    return estimates.assign(
        cells=n_obs,
        effect_pct=100 * (np.exp(estimates["coef"]) - 1),
        ci_low=100 * (np.exp(estimates["coef"] - 1.96 * estimates["se"]) - 1),
        ci_high=100 * (np.exp(estimates["coef"] + 1.96 * estimates["se"]) - 1),
    )


def fit_daily_panel(
    panel: pd.DataFrame, outcome: str, treatments, covariates=()
) -> pd.DataFrame:
    """Fit a daily panel regression with date and group-weekday fixed effects, clustering standard errors by week."""
    days = pd.to_datetime(panel["trip_date"])
    group_weekday = [
        f"{group} {day.weekday()}" if group in GROUPS else None
        for group, day in zip(panel["grp"], days)
    ]
    weeks = days - pd.to_timedelta(days.dt.weekday, "D")
    return fit_dense_ols(
        np.log(panel[outcome].astype(float)),
        treatments,
        [days, group_weekday],
        weeks,
        covariates,
    )


def group_effects(
    panel: pd.DataFrame, outcome="trips", trends=False, start="2025-01-05"
) -> pd.DataFrame:
    """Estimate the treatment effect for each treated group from `start` onward."""
    panel = panel[panel[outcome] > 0]
    days = pd.to_datetime(panel["trip_date"])
    group_masks = [panel["grp"] == group for group in GROUPS]
    trend_terms = (
        [
            mask * (days - pd.Timestamp("2024-01-01")).dt.days / 365
            for mask in group_masks
        ]
        if trends
        else []
    )
    return fit_daily_panel(
        panel, outcome, [mask & (days >= start) for mask in group_masks], trend_terms
    ).assign(grp=GROUPS)
