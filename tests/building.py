"""Builders for small test inputs. All teams, scores and API responses are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import INPUT_TABLES, ITEM_FIELDS

SEASON_START = datetime(2023, 8, 1, 18, tzinfo=UTC)
DEFAULT_DT = "2024-03-01"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Missing columns default to null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in INPUT_TABLES[table_name].items()
        ]
    )
    return pa.Table.from_pylist(rows, schema)


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows)).coalesce(2)


def write_input_file(data_dir: Path, table_name: str, rows: list[dict]) -> str:
    """Append one Parquet file to an input table and return the data directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(data_dir)


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from `SEASON_START`."""
    return SEASON_START + timedelta(days=days, **timedelta_kwargs)


def make_fixture(fixture_id, home=1, away=2, goals=(1, 0), **overrides) -> dict:
    """Build a silver row for a finished match that kicked off `fixture_id` days into the season."""
    return {
        "league": 7,
        "season": 2023,
        "dt": DEFAULT_DT,
        "fixture_id": fixture_id,
        "league_id": overrides.get("league", 7),
        "league_season": overrides.get("season", 2023),
        "home_team_id": home,
        "away_team_id": away,
        "status_short": "FT",
        "goals_home": goals[0],
        "goals_away": goals[1],
        "fixture_ts_utc": at(fixture_id or 0),
        **overrides,
    }


def update(update_id, fixture_id, fetch_time: datetime, **overrides) -> dict:
    """Build a polled update for `make_fixture(fixture_id)` with no arrival delay."""
    timestamps = {"fetched_at": fetch_time, "received_at": fetch_time}
    return {
        "update_id": update_id,
        **timestamps,
        **make_fixture(fixture_id, **overrides),
    }


def make_api_item(**fields) -> dict:
    """Build an API response item with the given silver fields nested at their JSON paths."""
    item: dict = {}
    for name, path, _ in ITEM_FIELDS:
        if name in fields:
            *parents, leaf = path.split(".")
            node = item
            for parent in parents:
                node = node.setdefault(parent, {})
            node[leaf] = fields[name]
    return item


def played(fixture_id: int, goals=(1, 0)) -> dict:
    """Build the API response item for `make_fixture(fixture_id)`."""
    return make_api_item(
        **make_fixture(fixture_id, goals=goals),
        fixture_date_utc=at(fixture_id).isoformat(),
    )


def make_snapshot(body, suffix="a", league=7, season=2023, dt=DEFAULT_DT) -> dict:
    """Build a bronze snapshot object. A non-bytes `body` is serialized as JSON."""
    dt_partition = "" if dt is None else f"dt={dt}/"
    key = f"bronze/fixtures/league={league}/season={season}/{dt_partition}fixtures_snapshot_{suffix}.json"
    content = body if isinstance(body, bytes) else json.dumps(body).encode()
    return {
        "object_key": key,
        "league": league,
        "season": season,
        "dt": dt,
        "body": content,
    }


def make_pull(
    pull_id: int, items: list, fetch_time: datetime = SEASON_START, **overrides
) -> dict:
    """Build the record of a successful API call that returned `items`."""
    response = {"http_status": 200, "body": json.dumps({"response": items})}
    request = {
        "pull_id": pull_id,
        "league": 7,
        "season": 2023,
        "fetched_at": fetch_time,
    }
    return request | response | overrides
