"""Base views and filters of the silver layer, shared by downstream plans."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    concat_ws,
    count,
    desc,
    expr,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    xxhash64,
)

from touchline.operators.picking import top_n_per_key
from touchline.operators.sizing import broadcast_if_small
from touchline.schemas import (
    FOLDER_KEYS,
    MISSING_COLUMNS_FIELD,
    SEASON_KEYS,
    SILVER_COLUMNS,
)

# Maximum number of rows in a folder's CSV sample.
SAMPLE_ROWS = 50

# SQL predicates on fixtures. The provider's status for a match ended in regular time is 'FT'.
FULL_TIME_FILTER = "status_short = 'FT'"
HAS_SCORE_FILTER = "goals_home IS NOT NULL AND goals_away IS NOT NULL"
HAS_ID_AND_KICK_OFF_FILTER = "fixture_id IS NOT NULL AND fixture_ts_utc IS NOT NULL"
DISTINCT_TEAMS_FILTER = "home_team_id <> away_team_id"
PLAUSIBLE_SCORE_FILTER = "goals_home BETWEEN 0 AND 20 AND goals_away BETWEEN 0 AND 20"


def latest_folders(df: DataFrame) -> DataFrame:
    """Return each season's latest folder, comparing `dt` lexicographically."""
    # Rank the distinct folders, because max() on a string column would sort all rows.
    return top_n_per_key(
        df.select(FOLDER_KEYS).distinct(), SEASON_KEYS, [desc("dt")], 1
    ).select(FOLDER_KEYS)


def build_folder_sequence(df: DataFrame) -> DataFrame:
    """Return each folder with its `previous_dt`, `next_dt` and `age` (0 = latest) in its season."""
    newest_first = Window.partitionBy(SEASON_KEYS).orderBy(desc("dt"))
    return (
        df.select(FOLDER_KEYS)
        .distinct()
        .withColumns(
            {
                "previous_dt": lead("dt").over(newest_first),
                "next_dt": lag("dt").over(newest_first),
                "age": row_number().over(newest_first) - 1,
            }
        )
    )


def filter_to_folders(df: DataFrame, folders: DataFrame) -> DataFrame:
    """Keep only the rows in the given folders."""
    # The `dt` predicate drops nothing, but triggers dynamic partition pruning.
    return df.join(
        broadcast_if_small(folders.select(FOLDER_KEYS)).where("dt >= ''"),
        FOLDER_KEYS,
        "semi",
    )


def exclude_folders(df: DataFrame, folders: DataFrame) -> DataFrame:
    """Drop the rows in the given folders."""
    return df.join(broadcast_if_small(folders.select(FOLDER_KEYS)), FOLDER_KEYS, "anti")


def get_current_rows(silver: DataFrame) -> DataFrame:
    """Return the rows in each season's latest folder."""
    return filter_to_folders(silver, latest_folders(silver))


def sample_rows(df: DataFrame, sample_size: int = SAMPLE_ROWS) -> DataFrame:
    """Return the first `sample_size` fixtures of each folder by id, for manual inspection."""
    return top_n_per_key(
        df, FOLDER_KEYS, [asc_nulls_last("fixture_id")], sample_size
    ).drop("place")


def compute_folder_digests(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute an order-independent `digest` of each folder's rows, plus any extra `aggregates`."""
    value_cols = [name for name in SILVER_COLUMNS if name in df.columns]
    # xxhash64 skips nulls and empty arrays, so hash each column's null indicator as well.
    row_hash = xxhash64(
        *value_cols,
        *map(isnull, value_cols),
        *{MISSING_COLUMNS_FIELD}.intersection(df.columns),
    )
    digest = concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(20,0)")))
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return df.groupBy(FOLDER_KEYS).agg(digest.alias("digest"), *agg_exprs)


def is_full_time(fixtures: DataFrame) -> Column:
    """Return whether a fixture ended in regular time, always true if its folder has no status."""
    if "status_short" not in fixtures.columns:
        return lit(True)
    if MISSING_COLUMNS_FIELD in fixtures.columns:
        return expr(
            f"{FULL_TIME_FILTER} OR array_contains({MISSING_COLUMNS_FIELD}, 'status_short')"
        )
    return expr(FULL_TIME_FILTER)


def filter_full_time(fixtures: DataFrame) -> DataFrame:
    """Return fixtures that ended in regular time."""
    return fixtures.where(is_full_time(fixtures))


def filter_finished(fixtures: DataFrame) -> DataFrame:
    """Return full-time fixtures with a score for labelling, even if other fields are missing."""
    return filter_full_time(fixtures).where(HAS_SCORE_FILTER)


def unlabelled(fixtures: DataFrame) -> DataFrame:
    """Return full-time fixtures with a missing score."""
    return filter_full_time(fixtures).where(f"NOT ({HAS_SCORE_FILTER})")


def filter_valid_matches(fixtures: DataFrame) -> DataFrame:
    """Return finished fixtures valid for analysis: with an id, kick-off and two distinct teams."""
    return filter_finished(fixtures).where(
        f"{HAS_ID_AND_KICK_OFF_FILTER} AND {DISTINCT_TEAMS_FILTER}"
    )


def filter_plausible_scores(fixtures: DataFrame) -> DataFrame:
    """Return fixtures with a plausible score, for fitting outlier-sensitive models."""
    return fixtures.where(PLAUSIBLE_SCORE_FILTER)


def filter_upcoming(fixtures: DataFrame) -> DataFrame:
    """Return fixtures that have not started and whose id, kick-off and teams are known."""
    has_teams_filter = "home_team_id IS NOT NULL AND away_team_id IS NOT NULL"
    return fixtures.where(
        f"status_short = 'NS' AND {HAS_ID_AND_KICK_OFF_FILTER} AND {has_teams_filter}"
    )
