"""Tests for tables with many partitions, which are written, listed and read on executors."""

from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from tests.building import make_fixture, make_df
from tests.comparing import assert_same_rows, values
from touchline.plans.features import build_feature_checks, build_feature_table
from touchline.schemas import FOLDER_KEYS, MISSING_COLUMNS_FIELD
from touchline.session import MAX_LISTED_FOLDERS_CONF
from touchline.sources.batches import read_files_batched, group_consecutive_rows
from touchline.sources.folders import FolderTable
from touchline.sources.lake import Lake
from touchline.sources.scopes import Scope, Touched
from touchline.sources.small_files import SmallFileStore
from touchline.workspace import materialize

# Synthetic edge-case values that exercise escaping, encoding and length limits.
DAYS = ["2024-03-01", "", "a/b=c {1} [*?] 50%41 \\ é+"]
TEAMS = [None, "", ' a, "b"\r\nc\\ ', "\n", "Спартак 🙂￿", "x" * 70_000]


@pytest.fixture
def listed_in_tasks(spark):
    spark.conf.set(MAX_LISTED_FOLDERS_CONF, "0")
    yield
    spark.conf.unset(MAX_LISTED_FOLDERS_CONF)


@pytest.fixture
def listed_keys(listed_in_tasks, monkeypatch) -> list[str]:
    """Record the partition prefixes listed during the test."""
    recorded_keys = []
    original_listing = SmallFileStore.listing

    def listing_spy(table, keys):
        recorded_keys.extend(sorted(key for (key,) in keys.collect()))
        return original_listing(table, keys)

    monkeypatch.setattr(SmallFileStore, "listing", listing_spy)
    return recorded_keys


def make_silver_df(spark, *rows):
    return make_df(spark, "silver_fixtures", list(rows))


@pytest.mark.parametrize(
    "name", ["features", "feature_samples", "feature_checks", "bronze"]
)
def test_task_io_and_native_spark_io_are_compatible(spark, lake, listed_in_tasks, name):
    rows = [
        make_fixture(n, dt=dt, home_team=team)
        for dt in DAYS
        for n, team in enumerate(TEAMS)
    ]
    for year in (1, 9999):
        kickoff = datetime(year, 2, 3, 4, 5, 6, 7, UTC)
        rows.append(
            make_fixture(0, league=-8, fixture_ts_utc=kickoff)
            | {"fixture_id": 2**62 + year}
        )
    rows = materialize(build_feature_table(make_silver_df(spark, *rows))).rows
    if name == "feature_checks":
        rows = build_feature_checks(rows)
    elif name == "bronze":
        rows = rows.selectExpr(
            *FOLDER_KEYS, "to_json(struct(fixture_id, home_team)) AS document"
        )
    task_table = getattr(lake, name)
    native_table = replace(task_table, path=lake.path("other"))
    task_table.replace(rows)
    native_table._create(rows)

    def to_json_rows(df):
        return df.selectExpr("to_json(struct(*)) AS row").toArrow()

    expected = to_json_rows(native_table._rows(None))
    assert expected.num_rows == rows.count()
    for actual_df in (task_table.read(), task_table._rows(None), native_table.read()):
        assert actual_df.dtypes == native_table._rows(None).dtypes
        assert_same_rows(to_json_rows(actual_df), expected)


def test_groups_consecutive_rows_across_batches():
    batches = [
        pa.record_batch({"key": list(keys), "n": [1, 2]}) for keys in ("ab", "bb", "bc")
    ]
    sizes = [
        (key, [batch.num_rows for batch in group])
        for key, group in group_consecutive_rows(batches, "key")
    ]
    assert sizes == [("a", [1]), ("b", [1, 2, 1]), ("c", [1])]


def test_task_read_reports_missing_columns_per_partition(spark, lake, listed_in_tasks):
    lake.silver.replace(make_silver_df(spark, make_fixture(1)))
    assert MISSING_COLUMNS_FIELD not in lake.silver.read_latest().columns
    lake.silver.replace(
        make_silver_df(spark, make_fixture(1, league=8)).drop("status_short")
    )
    assert values(
        lake.silver.read_latest(), "league", "status_short", MISSING_COLUMNS_FIELD
    ) == [
        (7, "FT", []),
        (8, None, ["status_short"]),
    ]


def test_replace_falls_back_to_overwrite_only_for_multi_file_partitions(
    spark, lake, monkeypatch
):
    lake.silver.replace(
        make_silver_df(spark, *(make_fixture(1, league=league) for league in (6, 7, 8)))
    )
    lake.silver.append(make_silver_df(spark, make_fixture(2, league=8)))
    overwritten_leagues = []
    original_overwrite = FolderTable._overwrite

    def overwrite_spy(table, df):
        overwritten_leagues.extend(values(df, "league"))
        original_overwrite(table, df)

    monkeypatch.setattr(FolderTable, "_overwrite", overwrite_spy)
    lake.silver.replace(
        make_silver_df(spark, *(make_fixture(3, league=league) for league in (7, 8, 9)))
    )
    assert overwritten_leagues == [(8,)]
    assert values(lake.silver.read(), "league", "fixture_id") == [
        (6, 1),
        (7, 3),
        (8, 3),
        (9, 3),
    ]
    assert [path.name for path in Path(lake.path("silver")).iterdir()] == ["fixtures"]


def test_replace_lists_only_target_partitions(spark, lake, listed_keys):
    df = materialize(
        build_feature_table(
            make_silver_df(spark, *(make_fixture(1, league=n) for n in (6, 7, 8)))
        )
    ).rows
    lake.feature_history.replace(df)
    lake.feature_history.replace(
        df.where("league = 7"), df.where("league > 6").select(FOLDER_KEYS)
    )
    assert listed_keys == ["7/2023/2024-03-01", "8/2023/2024-03-01"]
    assert values(lake.feature_history.read(), "league") == [(6,), (7,)]


def test_read_lists_only_requested_partitions(spark, lake, listed_keys):
    rows = [
        make_fixture(1, league=league, dt=dt)
        for league in (7, 70)
        for dt in ("", "a", "b")
    ]
    lake.silver.replace(make_silver_df(spark, *rows))
    requested = [
        rows[1],
        rows[1],
        rows[5],
        make_fixture(1, dt="c"),
        make_fixture(1, dt=None),
    ]
    requested_df = make_silver_df(
        spark, *requested, make_fixture(1, dt="d" * 300), make_fixture(1, dt="e\0")
    )
    assert values(lake.silver.read(requested_df), "league", "dt") == [
        (7, "a"),
        (70, "b"),
    ]
    assert [key[:9] for key in listed_keys] == [
        *("7/2023/a", "7/2023/c", "7/2023/dd", "7/2023/e\0"),
        "70/2023/b",
    ]
    scoped_table = Lake(spark, lake.root, Scope(league=70)).silver
    for table in (scoped_table, lake.silver.within(Touched(((70, 2023),)))):
        assert values(table.read(requested_df), "league", "dt") == [(70, "b")]


def test_batched_read_converts_mixed_timestamp_units():
    def read_file(file):
        unit = "ns" if file["number"] % 2 else "ms"
        yield pa.record_batch({"at": pa.array([-1, 1999], pa.timestamp(unit))})

    target_schema = pa.schema(
        {"number": pa.int64(), "at": pa.timestamp("us", "UTC"), "no": pa.string()}
    )
    batches = list(
        read_files_batched(
            [pa.record_batch({"number": range(100)})], read_file, target_schema
        )
    )
    assert len(batches) == 2
    table = pa.Table.from_batches(batches).sort_by("number")
    assert table["at"].cast(pa.int64()).to_pylist() == [-1000, 1_999_000, -1, 1] * 50
    assert table["no"].null_count == 200


def test_exists_skips_season_lookup_for_missing_table(lake, monkeypatch):
    monkeypatch.setattr(Touched, "below", None)
    assert not lake.silver.within(Touched(((7, 2023),))).exists()
