"""Input tables and the derived views shared across jobs."""

from contextlib import AbstractContextManager, nullcontext
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tapstand.functions import lowercase, parse_date, valid_age
from tapstand.operators.joins import join_labels, join_labels_left, join_labels_weighted
from tapstand.operators.ordering import one_per_key
from tapstand.operators.packing import Packing
from tapstand.operators.quality import pack_missing_flags
from tapstand.operators.skew import HotKeys, JoinType, find_hot_keys
from tapstand.schema import KEY, LABEL, STATUSES
from tapstand.sources.files import Location
from tapstand.sources.scratch import get_broadcast_threshold, staged_table
from tapstand.sources.tables import input_path, read_input

STATUS = "status"

# Right-inclusive bin edges and bin labels for the population served.
POPULATION_EDGES = [0, 100, 500, 2000, 10000]
POPULATION_BANDS = ["Very Low", "Low", "Medium", "High"]

JOINED_TABLES = ["train_values", "train_labels"]


class WaterPoints:
    """Reader for the input tables in one directory. ``options`` are passed to ``read_input``."""

    def __init__(self, spark: SparkSession, data_dir: str, **options: bool):
        self._read = partial(read_input, spark, data_dir, **options)
        self._join_is_large = partial(is_large, spark, data_dir, *JOINED_TABLES)

    @cached_property
    def values(self) -> DataFrame:
        return self._read("train_values")

    @cached_property
    def labels(self) -> DataFrame:
        return self._read("train_labels", spread=False)

    @cached_property
    def test_values(self) -> DataFrame:
        return self._read("test_values")

    @cached_property
    def n_rows(self) -> int:
        """The row count of the forms or the labels, whichever is greater."""
        return max(ids.count() for ids in self._id_columns())

    @cached_property
    def hot_ids(self) -> HotKeys:
        """The hot join keys in the forms and in the labels."""
        if not self._join_is_large():
            return HotKeys()
        return HotKeys(*(find_hot_keys(ids, KEY) for ids in self._id_columns()))

    def distinct_forms(self) -> DataFrame:
        """Deduplicate the forms by water point id."""
        return one_per_key(self.values, KEY)

    def distinct_labels(self) -> DataFrame:
        """Deduplicate the labels by water point id."""
        return one_per_key(self.labels, KEY)

    def merged(self, how: JoinType = "inner") -> DataFrame:
        """Join forms to their raw labels. Duplicate keys on either side fan out."""
        join_fn = join_labels_left if how == "left" else join_labels
        return join_fn(self.values, self.labels, KEY, self.hot_ids)

    def merged_compactly(self) -> DataFrame:
        """Return ``merged`` for jobs that read every column, packing large tables for the join."""
        if not self._join_is_large():
            return self.merged()
        packing = Packing.fit(self._read("train_values", spread=False).drop(KEY))
        joined = join_labels(packing.pack(self.values), self.labels, KEY, self.hot_ids)
        return packing.unpack(joined).select(
            *self.values.columns, *self.labels.drop(KEY).columns
        )

    def counted(
        self, how: JoinType = "inner", forms: DataFrame | None = None
    ) -> DataFrame:
        """Join forms to labels for aggregation. Duplicate labels may collapse into row weights.

        Pass ``forms`` to join a narrower projection instead of the full forms table.
        """
        forms = self.values if forms is None else forms
        if self._repeats_are_few:
            return forms.join(self.labels, KEY, how)
        return join_labels_weighted(forms, self.labels, KEY, how, self.hot_ids.left)

    def by_status(self) -> DataFrame:
        """Return ``counted`` with the lowercased label as ``status``."""
        return self.counted().withColumn(STATUS, lowercase(LABEL)).drop(LABEL)

    def gaps(self, how: JoinType) -> DataFrame:
        """Return ``counted`` with features reduced to missing-value flags, for a cheaper join."""
        return self.counted(
            how, pack_missing_flags(self.values, self.values.drop(KEY).columns)
        )

    def examples(self) -> DataFrame:
        """Return one row per water point whose ``status`` is one of the three classes."""
        valid_labels = normalize_labels(self.distinct_labels()).filter(
            col(STATUS).isin(STATUSES)
        )
        return join_labels(self.distinct_forms(), valid_labels, KEY)

    def joined_once(self, merged: DataFrame) -> AbstractContextManager[DataFrame]:
        """Materialize a merged table for reuse, unless it is small and cheap to recompute."""
        return staged_table(merged) if self._join_is_large() else nullcontext(merged)

    @cached_property
    def _repeats_are_few(self) -> bool:
        """Whether a sample shows no id with hundreds of duplicates.

        If so, pre-aggregating the labels of large tables would add a shuffle for no benefit. Small
        tables are always pre-aggregated, which is as fast as sampling them.
        """
        if not self._join_is_large():
            return False
        form_ids, label_ids = self._id_columns()
        return not find_hot_keys(
            form_ids.union(label_ids), KEY, min_rows=500, fraction=0.01
        )

    def _id_columns(self) -> list[DataFrame]:
        return [self._read(name, spread=False).select(KEY) for name in JOINED_TABLES]


def is_large(spark: SparkSession, data_dir: str, *tables: str) -> bool:
    """Check whether the tables exceed the broadcast threshold, and so could overload a task."""
    total_size = sum(
        Location(spark, input_path(data_dir, name)).size() for name in tables
    )
    return total_size > get_broadcast_threshold(spark)


def normalize_labels(labels: DataFrame) -> DataFrame:
    """Select each id with its lowercased label as ``status``."""
    return labels.select(KEY, lowercase(LABEL).alias(STATUS))


def recorded_on() -> Column:
    """Parse the visit date, returning null unless it is a valid ``yyyy-MM-dd`` date."""
    return parse_date("date_recorded", errors="coerce")


def pump_age() -> Column:
    """Return the pump's age in years at the visit, or null if unknown or implausible."""
    return valid_age(recorded_on(), "construction_year")
