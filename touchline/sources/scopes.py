"""Partition filters that restrict a run or micro-batch to specific leagues and seasons."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from touchline.schemas import SEASON_KEYS


@dataclass(frozen=True)
class Scope:
    """Optional league and season filters for a run."""

    league: int | None = None
    season: int | None = None

    def of(self, rows: DataFrame) -> DataFrame:
        """Return the rows within the scope."""
        return rows if self == Scope() else rows.where(self._contains())

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows outside the scope, which the run must leave unchanged."""
        return rows.where(~self._contains())

    def below(self, root: str) -> str:
        """Return a glob for the partitions in scope, to avoid listing the rest of the table."""
        if self == Scope():
            return root
        league, season = (
            "*" if value is None else value for value in (self.league, self.season)
        )
        return f"{root}/league={league}/season={season}"

    def keys(self, list_leagues: Callable[[], list[str]]) -> list[str]:
        """Return the partition keys in scope as `league` or `league/season`.

        `list_leagues` supplies all leagues when no league filter is set.
        """
        leagues = list_leagues() if self.league is None else [str(self.league)]
        return (
            leagues
            if self.season is None
            else [f"{league}/{self.season}" for league in leagues]
        )

    def _contains(self) -> Column:
        predicate = lit(True)
        for name in SEASON_KEYS:
            if getattr(self, name) is not None:
                predicate &= col(name) == getattr(self, name)
        return predicate


@dataclass(frozen=True)
class Touched:
    """The (league, season) pairs in a batch. This set is smaller than the batch's file listing."""

    seasons: tuple[tuple[int, int], ...]

    @classmethod
    def by(cls, rows: DataFrame) -> "Touched":
        """Collect the distinct (league, season) pairs in `rows`."""
        return cls(
            tuple(sorted(map(tuple, rows.select(SEASON_KEYS).distinct().collect())))
        )

    def around(self, rows: DataFrame) -> DataFrame:
        """Filter to any affected league in any affected season, using predicate pushdown."""
        for index, name in enumerate(SEASON_KEYS):
            values = (
                ", ".join(sorted({f"{pair[index]}L" for pair in self.seasons}))
                or "NULL"
            )
            rows = rows.where(f"{name} IN ({values})")
        return rows

    def below(self, root: str) -> str:
        """Return a glob that matches exactly these (league, season) partitions."""
        partitions = ",".join(
            f"{league}/season={season}" for league, season in self.seasons
        )
        return f"{root}/league={{{partitions}}}"

    def keys(self, list_leagues: Callable[[], list[str]]) -> list[str]:
        """Return the partition keys as `league/season`, without calling `list_leagues`."""
        return [f"{league}/{season}" for league, season in self.seasons]
