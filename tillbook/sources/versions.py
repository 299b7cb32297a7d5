"""Versioned outputs with atomic commits.

Overwriting a folder deletes the old result before the new one exists, and an interrupted append leaves partial
data. Instead, each run writes a new numbered subfolder and then publishes it by creating a small manifest::

    report/v00000001/rows/...        report/v00000001/_published.json
    report/v00000002/rows/...        (no manifest: the run was interrupted, so readers ignore the folder)

Data written by an earlier run is never modified or deleted.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.scratch import materialize

ROWS = "rows"

_MANIFEST_FILE = "_published.json"


@dataclass(frozen=True)
class Version:
    """One run's output: a folder of named tables and a manifest (``note``) holding state for the next run."""

    number: int
    folder: str
    note: dict[str, Any]

    def path(self, table: str = ROWS) -> str:
        return f"{self.folder}/{table}"


class VersionedFolder:
    """Reads and publishes the versions of one output."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark, location)
        self.location = self.files.absolute(location)
        self._highest_seen = 0

    def path(self, number: int, table: str = ROWS) -> str:
        """Return the path of a table in version ``number``."""
        return f"{self._folder(number)}/{table}"

    def published(self) -> Iterator[Version]:
        """Yield the published versions, newest first."""
        for number in range(self._highest_number(), 0, -1):
            manifest_path = self.path(number, _MANIFEST_FILE)
            if self.files.exists(manifest_path):
                yield Version(
                    number,
                    self._folder(number),
                    json.loads(self.files.read_text(manifest_path)),
                )

    def latest(self) -> Version | None:
        return next(self.published(), None)

    def current(self) -> Version:
        """Return the latest published version, raising if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing is published in {self.location}")
        return version

    @contextmanager
    def publish(self) -> Iterator[Version]:
        """Yield a draft version and publish it if the block exits without an error.

        Its manifest starts as a copy of the latest one. If another job publishes concurrently, this commit fails
        to prevent a lost update and can be retried.
        """
        latest = self.latest()
        number = self._highest_number() + 1
        draft = Version(
            number, self._folder(number), deepcopy(latest.note) if latest else {}
        )
        self.files.make_folder(draft.folder)
        yield draft
        if self.latest() != latest:
            raise RuntimeError(
                f"another job published to {self.location} while this one was writing"
            )
        self.files.create_text(draft.path(_MANIFEST_FILE), json.dumps(draft.note))

    def replace(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the only table of a new version and return the materialized rows."""
        with self.publish() as draft:
            return materialize(df, draft.path())

    def read(self, table: str = ROWS) -> DataFrame:
        """Read a table from the latest version."""
        return self.spark.read.parquet(self.current().path(table))

    def read_all(self, table: str = ROWS) -> DataFrame:
        """Read all parts of an append-only table, as listed in the latest manifest."""
        return self.read_parts(self.current().note[table])

    def read_parts(self, parts: list[dict[str, Any]]) -> DataFrame:
        """Read the given parts, each identified by its ``version`` number and ``table`` name."""
        return self.spark.read.parquet(
            *(self.path(part["version"], part["table"]) for part in parts)
        )

    def discard_own_outdated_rows(self, keep: int = 10) -> None:
        """Delete the rows of the version ``keep`` versions before the latest, if this instance wrote it.

        Call after each full overwrite so a long-running stream does not retain one snapshot per batch.
        """
        self.discard_own(self.current().number - max(keep, 1), ROWS)

    def discard_own(self, number: int, entry: str) -> None:
        """Delete an entry from version ``number``. Does nothing unless this instance wrote that version."""
        if self.files.made(self._folder(number)):
            self.files.remove_from_own_folder(self._folder(number), entry)

    def _folder(self, number: int) -> str:
        return f"{self.location}/v{number:08d}"

    def _highest_number(self) -> int:
        """Return the highest version started. Numbers are contiguous, so only the first call has to list the folder."""
        names = [] if self._highest_seen else self.files.names_in(self.location)
        number = max(
            [
                self._highest_seen,
                *(int(name[1:]) for name in names if re.fullmatch(r"v[0-9]{8}", name)),
            ]
        )
        while self.files.exists(self._folder(number + 1)):
            number += 1
        self._highest_seen = number
        return number
