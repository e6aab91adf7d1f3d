"""Versioned outputs, replaced atomically by writing a new ``edition-N`` folder.

Readers use the latest complete version, so they never see a mix of tables from different runs, and
a failed run leaves the previous version current. Old versions are not deleted, so in-flight reads
can finish. Concurrent writers are not supported.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from panelcast.sources import files

_VERSION_PATTERN = re.compile(r"/edition-(\d+)$")
_COMPLETE = "_COMPLETE"


class OutputVersion(NamedTuple):
    """A version of the output at ``home``. Its ``state`` is current, superseded or unfinished."""

    home: str
    number: int
    state: str

    @property
    def folder(self) -> str:
        return _folder(self.home, self.number)


@contextmanager
def new_edition(spark: SparkSession, home: str) -> Iterator[str]:
    """Yield the path for a new version, and commit it if the block exits without an error.

    Raises ``FileExistsError`` if ``home`` contains anything other than version folders, because
    the new version would hide that data from readers.
    """
    children = files.list_children(spark, home)
    if unexpected_path := next(
        (path for path in children if not _VERSION_PATTERN.search(path)), None
    ):
        raise FileExistsError(
            f"Cannot write to {home}: {unexpected_path} is not an edition of an output."
        )
    version_path = _folder(home, max(_parse_version_numbers(children), default=0) + 1)
    yield version_path
    files.write_text(spark, f"{version_path}/{_COMPLETE}", "")


def current_version_path(spark: SparkSession, home: str) -> str | None:
    """Return the path of the latest complete version, or None if there is none."""
    return next(
        (
            version.folder
            for version in list_versions(spark, home)
            if version.state == "current"
        ),
        None,
    )


def superseded(spark: SparkSession, home: str) -> list[str]:
    """List the paths of superseded versions, which can be deleted once no reader is using them."""
    return [
        version.folder
        for version in list_versions(spark, home)
        if version.state == "superseded"
    ]


def list_versions(spark: SparkSession, home: str) -> list[OutputVersion]:
    """List an output's versions, oldest first. Unfinished versions may still be in progress."""

    def get_state(number: int) -> str:
        if number == current_number:
            return "current"
        return "superseded" if number < current_number else "unfinished"

    def is_complete(number: int) -> bool:
        return files.exists(spark, f"{_folder(home, number)}/{_COMPLETE}")

    numbers = _parse_version_numbers(files.list_children(spark, home))
    current_number = next(filter(is_complete, reversed(numbers)), 0)
    return [OutputVersion(home, number, get_state(number)) for number in numbers]


def list_versions_recursive(spark: SparkSession, root: str) -> Iterator[OutputVersion]:
    """Yield the versions of all outputs under ``root``, without descending into version folders."""
    if versions := list_versions(spark, root):
        yield from versions
        return
    for name in sorted(files.list_folder_names(spark, root)):
        yield from list_versions_recursive(spark, f"{root}/{name}")


def _parse_version_numbers(paths: list[str]) -> list[int]:
    return sorted(
        int(match[1]) for match in map(_VERSION_PATTERN.search, paths) if match
    )


def _folder(home: str, number: int) -> str:
    return f"{home}/edition-{number}"
