"""Atomic table replacement, so that readers never see missing or partially written tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from zonesift.sources.files import list_child_names, exists, write_text

# Unlike Spark's _SUCCESS, this marker is created only after all tables in a generation are written and validated.
COMPLETE_MARKER = "_COMPLETE"

_PREFIX, _DIGITS = "generation-", 6


@dataclass(frozen=True)
class GenerationStore:
    """Numbered directories under a root, each a full version of a dataset. The latest complete one is current.

    Concurrent writers are not supported. The store never deletes data, so a reader can keep using the generation it
    opened; ``superseded`` lists the generations that a retention job may delete.
    """

    spark: SparkSession
    root: str

    def current(self) -> str | None:
        """Return the directory of the latest complete generation, or None if there is none."""
        newest_first = reversed(self._folders())
        return next(
            (
                path
                for path in newest_first
                if exists(self.spark, f"{path}/{COMPLETE_MARKER}")
            ),
            None,
        )

    def next_folder(self) -> str:
        """Return the next unused generation path. Paths of aborted generations are not reused."""
        last_generation = max(
            (int(path[-_DIGITS:]) for path in self._folders()), default=0
        )
        return f"{self.root}/{_PREFIX}{last_generation + 1:0{_DIGITS}d}"

    @contextmanager
    def writing(self) -> Iterator[str]:
        """Yield a new generation path to write to, and commit it as current if the block succeeds."""
        path = self.next_folder()
        yield path
        write_text(self.spark, f"{path}/{COMPLETE_MARKER}", "")

    def superseded(self) -> list[str]:
        """Return the directories of generations older than the current one, whether complete or not."""
        current = self.current()
        return [path for path in self._folders() if current and path < current]

    def _folders(self) -> list[str]:
        return [
            f"{self.root}/{name}"
            for name in list_child_names(
                self.spark, self.root, _PREFIX + "[0-9]" * _DIGITS
            )
        ]
