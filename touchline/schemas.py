"""Schemas and keys of every table the library reads or shares between jobs."""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]
"""Column names with their Spark SQL types, in table order."""

# Composite keys, each ordered from coarse to fine. `league` and `season` are partition columns and
# may differ from an item's own `league_id` and `league_season`. An appearance is one team's side of
# a fixture.
SEASON_KEYS = ["league", "season"]
FOLDER_KEYS = [*SEASON_KEYS, "dt"]
FIXTURE_KEYS = [*SEASON_KEYS, "fixture_id"]
TEAM_KEYS = [*SEASON_KEYS, "team_id"]
APPEARANCE_KEYS = [*FIXTURE_KEYS, "is_home", "team_id"]
SIDES = ("home", "away")

SEASON_COLUMNS = {"league": "bigint", "season": "bigint"}
FOLDER_COLUMNS = {**SEASON_COLUMNS, "dt": "string"}

# Content digest of the silver partition that a derived table was built from.
DIGEST_COLUMNS = {**FOLDER_COLUMNS, "digest": "string"}

# Field mapping for the provider's items: (silver column, JSON path, silver type).
ITEM_FIELDS = (
    ("fixture_id", "fixture.id", "bigint"),
    ("fixture_date_utc", "fixture.date", "string"),
    ("league_id", "league.id", "bigint"),
    ("league_name", "league.name", "string"),
    ("league_season", "league.season", "bigint"),
    ("home_team_id", "teams.home.id", "bigint"),
    ("home_team", "teams.home.name", "string"),
    ("away_team_id", "teams.away.id", "bigint"),
    ("away_team", "teams.away.name", "string"),
    ("status_short", "fixture.status.short", "string"),
    ("status_long", "fixture.status.long", "string"),
    ("status_elapsed", "fixture.status.elapsed", "bigint"),
    ("goals_home", "goals.home", "bigint"),
    ("goals_away", "goals.away", "bigint"),
    ("score_ht_home", "score.halftime.home", "bigint"),
    ("score_ht_away", "score.halftime.away", "bigint"),
    ("venue_name", "fixture.venue.name", "string"),
    ("venue_city", "fixture.venue.city", "string"),
)
INTEGER_FIELDS = [name for name, _, dtype in ITEM_FIELDS if dtype == "bigint"]

SILVER_COLUMNS = {
    **{name: dtype for name, _, dtype in ITEM_FIELDS},
    "fixture_ts_utc": "timestamp",
}

# Lineage of a silver row: its source bronze object and its index in that object's item array.
PROVENANCE_COLUMNS = {"source_key": "string", "source_pos": "int"}

# Silver columns required to compute reliable features and labels.
REQUIRED_COLUMNS = [
    "fixture_id",
    "fixture_ts_utc",
    "league_season",
    "home_team_id",
    "away_team_id",
    "goals_home",
    "goals_away",
    "status_short",
]

# Added to silver rows when a partition's files lack required columns; lists the missing columns.
MISSING_COLUMNS_FIELD = "missing_columns"

# Fixture state as reported by a single polled update.
FIXTURE_STATE_COLUMNS = {
    "fixture_ts_utc": "timestamp",
    "home_team_id": "bigint",
    "away_team_id": "bigint",
    "status_short": "string",
    "status_elapsed": "bigint",
    "goals_home": "bigint",
    "goals_away": "bigint",
}

# The latest polled update for a fixture.
POLLED_STATE_COLUMNS = {
    **SEASON_COLUMNS,
    "fixture_id": "bigint",
    "update_id": "bigint",
    "fetched_at": "timestamp",
    **FIXTURE_STATE_COLUMNS,
}

# Form features for one team; the feature table has a home and an away set.
FORM_COLUMNS = {
    "l5_gf_avg": "double",
    "l5_ga_avg": "double",
    "l5_points_avg": "double",
    "l5_win_rate": "double",
    "l5_wins": "double",
    "l5_draws": "double",
    "l5_losses": "double",
    "l5_gf_sum": "double",
    "l5_ga_sum": "double",
    "streak_wins": "bigint",
    "streak_unbeaten": "bigint",
}
FORM_FEATURES = [f"{side}_{name}" for side in SIDES for name in FORM_COLUMNS]
LABEL_COLUMNS = {"label_1x2": "string", "label_ou25": "bigint"}


def _side_columns(side: str) -> ColumnTypes:
    columns = {
        "fixture_ts_utc": "timestamp",
        **FORM_COLUMNS,
        f"{side}_team_id": "bigint",
    }
    return {f"{side}_{name}": dtype for name, dtype in columns.items()}


FEATURE_COLUMNS = {
    **SILVER_COLUMNS,
    **LABEL_COLUMNS,
    **_side_columns("home"),
    **_side_columns("away"),
}

# Fields of the JSON sidecar file written for each feature partition.
CHECK_COLUMNS = {
    "rows": "bigint",
    "cols": "bigint",
    "label_1x2_counts": "map<string,bigint>",
    "ou25_rate": "double",
    "some_home_cols": "array<string>",
    "some_away_cols": "array<string>",
}

INPUT_TABLES: Mapping[str, ColumnTypes] = {
    "api_pulls": {
        "pull_id": "bigint",
        **SEASON_COLUMNS,
        "status": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "bronze_snapshots": {"object_key": "string", **FOLDER_COLUMNS, "body": "binary"},
    "staged_fixtures": {
        "object_key": "string",
        "item_pos": "int",
        **FOLDER_COLUMNS,
        **{name: "string" for name, _, _ in ITEM_FIELDS},
    },
    "silver_fixtures": {**FOLDER_COLUMNS, **SILVER_COLUMNS},
    "fixture_updates": {
        "update_id": "bigint",
        **SEASON_COLUMNS,
        "fetched_at": "timestamp",
        "received_at": "timestamp",
        "fixture_id": "bigint",
        **FIXTURE_STATE_COLUMNS,
    },
    "lake_objects": {
        "object_key": "string",
        "size_bytes": "bigint",
        "last_modified": "timestamp",
    },
    "season_tasks": {
        "task_id": "bigint",
        **FOLDER_COLUMNS,
        "requested_at": "timestamp",
    },
}


def to_ddl(columns: ColumnTypes) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
