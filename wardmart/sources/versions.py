"""Naming and discovery of a table's version directories.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Each write therefore
goes to a new numbered directory and is committed only once Spark writes its ``_SUCCESS`` marker::

    fact_billing/000000/00000001-full/          full snapshot; supersedes all earlier versions
    fact_billing/000000/00000002-patch/         upserts and deletes by key
    fact_billing/000000/00000051-patch~2/       compacted patches from version 2 onward
    billing_error/000001/00000107-append-x/     appended rows, with label x
    dim_patient/000000/00000003-full@9f2c/      visible only once release 9f2c is committed

Versions are grouped into pages of 100. Resolving the current snapshot lists only the pages that
contain it, regardless of the length of the table's history. This module never deletes anything.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import SparkSession

from wardmart.filesystem import find

FULL, APPEND, PATCH = "full", "append", "patch"
PAGE_SIZE = 100

_VERSION_NAME_PATTERN = re.compile(
    rf"(\d+)-({FULL}|{APPEND}|{PATCH})(?:~(\d+))?(?:-([^@]+))?(?:@(.+))?"
)


class Version(NamedTuple):
    """A single write to a table, covering versions ``first`` through ``number``."""

    number: int
    kind: str
    first: int
    label: str
    release: str
    path: str


@dataclass(frozen=True)
class VersionHistory:
    """The versions under ``path``. ``counts`` checks whether a release's versions are visible."""

    spark: SparkSession
    path: str
    counts: Callable[[str], bool]
    _finished: set[str] = field(default_factory=set)

    def next(
        self, kind: str, label: str, release: str, first: int | None = None
    ) -> Version:
        """Return the next version to write, numbered after all attempts, even uncommitted ones."""
        attempts = (
            attempt
            for page in self._pages()[::-1]
            for attempt in self._attempts(page)[::-1]
        )
        number = next((attempt.number for attempt in attempts), 0) + 1
        suffixes = (
            f"{sep}{value}"
            for sep, value in zip("~-@", (first, label, release))
            if value
        )
        path = f"{self.path}/{number // PAGE_SIZE:06d}/{number:08d}-{kind}{''.join(suffixes)}"
        return Version(number, kind, first or number, label, release, path)

    def live(self) -> list[Version]:
        """Return the versions that make up the current snapshot, oldest first."""
        live_versions: list[Version] = []
        for page in reversed(self._pages()):
            if live_versions and page * PAGE_SIZE >= live_versions[0].first:
                continue
            for version in reversed(self._completed(page)):
                if not live_versions or version.number < live_versions[0].first:
                    live_versions.insert(0, version)
                    if version.kind == FULL:
                        return live_versions
        return live_versions

    def after(self, version_number: int) -> list[Version]:
        """Return the committed versions after ``version_number``, oldest first."""
        pages = [page for page in self._pages() if page >= version_number // PAGE_SIZE]
        return [
            v
            for page in pages
            for v in self._completed(page)
            if v.number > version_number
        ]

    def _pages(self) -> list[int]:
        page_dirs = find(self.spark, self.path, "[0-9]" * 6)
        return sorted(int(page_dir.rpartition("/")[2]) for page_dir in page_dirs)

    def _attempts(self, page: int) -> list[Version]:
        paths = find(self.spark, f"{self.path}/{page:06d}", "*")
        matches = (
            (_VERSION_NAME_PATTERN.fullmatch(path.rpartition("/")[2]), path)
            for path in paths
        )
        return sorted(
            Version(
                int(match[1]),
                match[2],
                int(match[3] or match[1]),
                *match.groups("")[3:],
                path,
            )
            for match, path in matches
            if match
        )

    def _completed(self, page: int) -> list[Version]:
        attempts = self._attempts(page)
        # With a single writer, the cache is up to date if it already contains the latest attempt.
        if attempts and attempts[-1].path not in self._finished:
            markers = find(self.spark, f"{self.path}/{page:06d}", "*/_SUCCESS")
            self._finished.update(
                marker.removesuffix("/_SUCCESS") for marker in markers
            )
        finished = (attempt for attempt in attempts if attempt.path in self._finished)
        return [version for version in finished if self.counts(version.release)]
