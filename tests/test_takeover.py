"""Tests for migrating a legacy file-based lake. All files, including corrupt ones, are synthetic."""

import json
from datetime import UTC
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import DEFAULT_DT, make_arrow_table, at, make_fixture, played
from tests.comparing import values
from touchline.cli import main
from touchline.schemas import SILVER_COLUMNS
from touchline.sources.objects import repartition_by_size

RUN_DATE = "2024-04-01"


def write_partition_file(
    root: Path, league: int, name: str, content: pa.Table | bytes, dt: str = DEFAULT_DT
) -> None:
    file = root / f"league={league}/season=2023/dt={dt}/{name}"
    file.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(content, bytes):
        file.write_bytes(content)
    else:
        pq.write_table(content, file, row_group_size=1)


def make_pandas_silver_table(unit: str = "ns") -> pa.Table:
    table = make_arrow_table(
        "silver_fixtures", [make_fixture(1), make_fixture(2, status_short="AET")]
    )
    kickoff_ts = table["fixture_ts_utc"].cast(pa.timestamp(unit, "UTC"))
    return table.select(list(SILVER_COLUMNS)[:-1]).append_column(
        "fixture_ts_utc", kickoff_ts
    )


def write_mixed_silver_files(root: Path) -> str:
    for league, unit in enumerate(("ns", "us", "ms")):
        write_partition_file(
            root, league, "fixtures.parquet", make_pandas_silver_table(unit)
        )
    write_partition_file(root, 0, "backup.parquet", make_pandas_silver_table())
    write_partition_file(
        root,
        3,
        "fixtures.parquet",
        make_pandas_silver_table().drop_columns("status_short"),
    )
    for league in (4, 5, 6):
        write_partition_file(
            root,
            league,
            "fixtures.parquet",
            make_pandas_silver_table(),
            dt="2024-01-01",
        )
    write_partition_file(root, 4, "fixtures_sample.csv", b"fixture_id\n1\n")
    write_partition_file(root, 5, "fixtures.parquet", b"damaged")
    (root / f"league=6/season=2023/dt={DEFAULT_DT}").mkdir()
    return str(root)


def test_import_reports_unreadable_seasons_and_tracks_missing_columns(
    spark, lake, tmp_path, capsys
):
    assert (
        main(
            [
                "import-silver",
                "--source",
                write_mixed_silver_files(tmp_path),
                "--lake",
                lake.root,
            ]
        )
        == 1
    )
    assert "fixtures_sample.csv" in capsys.readouterr().out
    silver_df = lake.silver.read_latest().where("fixture_id = 1")
    assert values(silver_df, "league", "fixture_ts_utc", "missing_columns") == [
        *((league, at(1), []) for league in range(3)),
        (3, at(1), ["status_short"]),
    ]


def test_partition_count_scales_with_total_file_size(spark):
    listing_df = spark.range(100).selectExpr(
        "string(id) AS object_key", "64L * 1048576 AS size_bytes"
    )
    assert repartition_by_size(listing_df).rdd.getNumPartitions() == 51
