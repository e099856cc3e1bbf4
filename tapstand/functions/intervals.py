"""Confidence intervals for a proportion, as a struct of ``ci_low`` and ``ci_high``."""

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, sqrt, struct, when

from tapstand.functions.columns import ColumnOrName, column


def wilson_interval(
    successes: ColumnOrName, trials: ColumnOrName, level: float = 0.95
) -> Column:
    """Compute the Wilson (1927) score interval without continuity correction.

    The normal quantile is rounded to six decimals to match published tables: 1.959964 at 95%.
    """
    z = round(NormalDist().inv_cdf((1 + level) / 2), 6)
    successes = column(successes)
    trials = column(trials)
    centre = (successes + z**2 / 2) / (trials + z**2)
    margin = (
        z * sqrt(successes / trials * (trials - successes) + z**2 / 4) / (trials + z**2)
    )
    return struct(
        when(successes == 0, 0.0).otherwise(centre - margin).alias("ci_low"),
        when(successes == trials, 1.0).otherwise(centre + margin).alias("ci_high"),
    )


def bootstrap_interval(
    successes: ColumnOrName,
    trials: ColumnOrName,
    seed: Column,
    level: float = 0.95,
    n_resamples: int = 1000,
) -> Column:
    """Compute the percentile bootstrap interval, deterministic for a given 64-bit ``seed``.

    The success count in a resample of binary outcomes follows a binomial distribution, so
    resamples are drawn from the two counts without rescanning the underlying rows.
    """
    quantiles = [(1 - level) / 2, (1 + level) / 2]

    @pandas_udf("ci_low double, ci_high double")
    def resample(
        successes: pd.Series, trials: pd.Series, seeds: pd.Series
    ) -> pd.DataFrame:
        bounds = [
            np.quantile(
                np.random.default_rng(seed).binomial(n, k / n, n_resamples) / n,
                quantiles,
            )
            for k, n, seed in zip(successes, trials, seeds.to_numpy().view(np.uint64))
        ]
        return pd.DataFrame(bounds, columns=["ci_low", "ci_high"])

    return resample(column(successes), column(trials), seed.cast("long"))
