"""Isotonic regression of rates using the pool adjacent violators algorithm (Ayer et al., 1955)."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tapstand.functions import quoted


def fit_isotonic_rates(
    counts: DataFrame,
    by: Sequence[str],
    order_col: str,
    events_col: str,
    trials_col: str,
) -> DataFrame:
    """Add ``fitted_rate``, a per-group weighted least-squares fit, non-decreasing in ``order_col``.

    ``counts`` has one row per group and ``order_col`` value. Each group is processed in a single
    task, so groups must be small.
    """

    def fit_group(group: pa.Table) -> pa.Table:
        sorted_group, pools = group.sort_by(order_col), []
        for n_events, n_trials in zip(
            sorted_group[events_col].to_pylist(), sorted_group[trials_col].to_pylist()
        ):
            pool = (n_events, n_trials, 1)
            while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
                pool = tuple(map(sum, zip(pools.pop(), pool)))
            pools.append(pool)
        rates = [
            n_events / n_trials
            for n_events, n_trials, n_rows in pools
            for _ in range(n_rows)
        ]
        return sorted_group.append_column("fitted_rate", pa.array(rates))

    schema = StructType([*counts.schema, StructField("fitted_rate", DoubleType())])
    return counts.groupBy(quoted(by)).applyInArrow(fit_group, schema)
