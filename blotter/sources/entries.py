"""Directory layout of a journal, and resolution of the directories needed for a read."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

from blotter.sources.files import glob, join_path
from blotter.sources.tables import is_committed

# Identifies an entry. A source table numbers its entries sequentially: (1,), (2,) and so on. A derived
# table uses the offsets of its sources, so it knows where to resume after an interruption.
Position = tuple[int, ...]

ENTRY, BALANCE = "entry", "balance"


class EntryStore:
    """Journal entries and balances (snapshots) under `path`. Each is visible once Spark commits it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def last(self) -> Position:
        """Return the position of the latest entry, or an empty tuple if there is none."""
        return next(self.counted(ENTRY), ())

    def last_final(self) -> Position:
        """Return the latest durable position, which an interruption cannot roll back."""
        return self.last()

    def following(self) -> Position:
        """Return the position of the next entry of a source (non-derived) table."""
        return (sum(self.last()) + 1,)

    def written(self, position: Position) -> None:
        """Hook called after the entry at `position` has been written."""

    def standing(self, as_of: Position | None = None) -> list[str]:
        """Return the directories needed to read the table at `as_of`: the latest snapshot and later entries."""
        snapshot_position = next(self.counted(BALANCE, through=as_of), ())
        snapshot_dirs = (
            [self.folder(BALANCE, snapshot_position)] if snapshot_position else []
        )
        return [*snapshot_dirs, *self.between(snapshot_position, as_of)]

    def between(self, after: Position, through: Position | None) -> list[str]:
        """Return the directories of the entries in the range (`after`, `through`], oldest first."""
        return [
            self.folder(ENTRY, position)
            for position in sorted(self.counted(ENTRY, after, through))
        ]

    def counted(
        self, kind: str, after: Position = (), through: Position | None = None
    ) -> Iterator[Position]:
        """Yield the committed positions of `kind` in the range (`after`, `through`], newest first.

        Commit status is checked only for positions within the range.
        """
        dir_names = (
            path.rpartition("/")[2]
            for path in glob(self.spark, f"{self.path}/{kind}-*")
        )
        for position in sorted(
            (tuple(map(int, name.split("-")[1:])) for name in dir_names), reverse=True
        ):
            in_range = after < position and (through is None or position <= through)
            if in_range and is_committed(self.spark, self.folder(kind, position)):
                yield position

    def folder(self, kind: str, position: Position) -> str:
        """Return the directory path of an entry or balance snapshot."""
        return join_path(
            self.path, "-".join([kind, *(f"{offset:06d}" for offset in position)])
        )
