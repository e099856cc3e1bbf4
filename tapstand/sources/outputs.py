"""Publish a job's tables atomically, without modifying previously published versions.

Each run writes to a new version directory and commits it by writing a marker file last::

    output/
        000001-5d41402a/   scorecard/  report.json  _PUBLISHED
        000002-7c211433/   scorecard/                  (interrupted: never read)
        000002-9e107d9d/   scorecard/  report.json  _PUBLISHED     <- current

Readers see the latest published version, so a rerun replaces the output and an interrupted run
leaves the previous output readable. Nothing is renamed or deleted, so this is also safe on object
stores.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapstand.session import run_concurrently
from tapstand.sources.files import Location
from tapstand.sources.scratch import new_scratch_path
from tapstand.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

STREAM_PROGRESS_DIR = "_progress"

_VERSION_NAME_PATTERN = re.compile(r"(\d+)-[0-9a-f]{8}")
_PUBLISHED_MARKER = "_PUBLISHED"
_REPORT_FILE = "report.json"


class Version:
    """The tables and report produced by one run or micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, number: int):
        self.spark = spark
        self.folder = folder
        self.number = number

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        return Location(self.spark, self.path(name)).exists()

    def read(
        self, name: str, schema: StructType | None = None, file_format: str = "parquet"
    ) -> DataFrame:
        return read_table(self.spark, self.path(name), schema, file_format)

    def read_report(self) -> dict:
        return json.loads(Location(self.spark, self.path(_REPORT_FILE)).read_text())


class StagedVersion(Version):
    """A version that is still being written and is not yet visible to readers."""

    def __init__(self, spark: SparkSession, folder: str, number: int):
        super().__init__(spark, folder, number)
        self.facts: dict[str, object] = {}

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        write_table(df, self.path(name), file_format, partition_by)
        return self.read(name, df.schema, file_format)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        write_tasks = {
            name: partial(self.write, name, df) for name, df in tables.items()
        }
        return run_concurrently(self.spark, write_tasks)

    def build_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write tables concurrently, for builders that trigger Spark jobs themselves."""

        def build(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        return run_concurrently(
            self.spark, {name: partial(build, name) for name in builders}
        )

    def report(self, **metrics: object) -> None:
        """Log run metrics and add them to ``report.json``."""
        self.facts.update(metrics)
        for name, value in metrics.items():
            log.info("%s: %s", name, value)


class Output:
    """A job's versioned output directory. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @classmethod
    def of_job(cls, spark: SparkSession, job_name: str, folder: str | None) -> "Output":
        """Return the output at ``folder``, defaulting to a new path in shared scratch storage."""
        return cls(spark, folder or new_scratch_path(spark, job_name))

    def part(self, name: str) -> "Output":
        """Return a nested, independently versioned output for one stage of a multi-stage job."""
        return Output(self.spark, f"{self.folder}/{name}")

    def history(self) -> Iterator[Version]:
        """Yield the published versions, newest first."""
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch,
            Location(self.spark, self.folder).children(),
        )
        for number, name in sorted(
            ((int(m[1]), m[0]) for m in matches if m), reverse=True
        ):
            version = Version(self.spark, f"{self.folder}/{name}", number)
            if version.has(_PUBLISHED_MARKER):
                yield version

    def current(self) -> Version | None:
        return next(self.history(), None)

    def expired(self, keep: int = 1) -> list[str]:
        """List run directories, published or not, that predate the ``keep`` latest versions.

        No job reads them again, so they are safe to delete. Streaming versions never expire because
        they make up the stream's history.
        """
        if keep < 1:
            raise ValueError("the current version must be kept")
        names = Location(self.spark, self.folder).children()
        retained = list(islice(self.history(), keep))
        if STREAM_PROGRESS_DIR in names or not retained:
            return []
        matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, sorted(names)))
        folders = [
            f"{self.folder}/{m[0]}" for m in matches if int(m[1]) <= retained[-1].number
        ]
        return [folder for folder in folders if folder != retained[-1].folder]

    def read(
        self, name: str, schema: StructType | None = None, file_format: str = "parquet"
    ) -> DataFrame:
        """Read a table from the current version."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return version.read(name, schema, file_format)

    def read_appended(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read an append-only table across all published versions, as written by streaming jobs."""
        paths = [version.path(name) for version in self.history() if version.has(name)]
        return read_table(self.spark, paths, schema)

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator[StagedVersion]:
        """Stage the next version and publish it if the ``with`` block exits without an error."""
        if number is None:
            current = self.current()
            number = current.number + 1 if current else 1
        staged = StagedVersion(
            self.spark, f"{self.folder}/{number:06d}-{uuid.uuid4().hex[:8]}", number
        )
        yield staged
        Location(self.spark, staged.path(_REPORT_FILE)).create(
            json.dumps(staged.facts, indent=2)
        )
        Location(self.spark, staged.path(_PUBLISHED_MARKER)).create()
        log.info("published %s", staged.folder)

    def publish_once(
        self,
        inputs: Sequence[str],
        build: Callable[[StagedVersion], object],
        settings: object = None,
    ) -> Version:
        """Run ``build`` and publish, unless the current version has the same inputs and settings.

        This lets an interrupted job resume after its last completed stage.
        """
        fingerprint = [Location(self.spark, path).signature() for path in inputs] + [
            repr(settings)
        ]
        current = self.current()
        if current and current.read_report().get("made_from") == fingerprint:
            log.info("reusing %s", current.folder)
            return current
        with self.publish() as staged:
            staged.report(made_from=fingerprint)
            build(staged)
        return staged
