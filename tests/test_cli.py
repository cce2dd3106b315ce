"""End-to-end tests for the command-line interface."""

from tests.building import (
    write_input_file,
    at,
    make_fixture,
    make_df,
    played,
    make_pull,
    make_snapshot,
    update,
)
from tests.comparing import values
from touchline.cli import main


def test_layer_commands_enforce_strict_validation(spark, lake, tmp_path, capsys):
    pulls = [
        make_pull(1, [played(1), played(2)]),
        make_pull(2, [played(3, goals=(None, 0)), 0], at(1)),
    ]
    input_path = write_input_file(tmp_path, "api_pulls", pulls)
    lake_args = ["--lake", lake.root]

    assert main(["features", *lake_args]) == 1
    assert "silver/fixtures" in capsys.readouterr().err
    assert main(["land", "--data", input_path, *lake_args]) == 0
    assert main(["silver", *lake_args, "--strict"]) == 1
    assert (
        main(
            ["silver", *lake_args, "--strict", "--season", "2023", "--dt", "2023-08-01"]
        )
        == 0
    )
    assert main(["features", *lake_args, "--strict", "--run-date", "2024-01-01"]) == 0
    assert main(["silver", *lake_args]) == 0
    assert main(["features", *lake_args, "--strict", "--run-date", "2024-01-02"]) == 1
    assert values(lake.features.read(), "dt", "fixture_id") == [
        ("2024-01-01", 1),
        ("2024-01-01", 2),
    ]


def test_silver_stream_consumes_bronze_stream_output(spark, lake, tmp_path):
    def ingest_pulls(*pulls: dict) -> list[tuple]:
        input_path = write_input_file(tmp_path, "api_pulls", list(pulls))
        assert (
            main(["stream", "bronze", "--data", input_path, "--lake", lake.root]) == 0
        )
        assert main(["stream", "silver", "--lake", lake.root]) == 0
        return values(lake.silver.read(), "fixture_id", "goals_home")

    assert ingest_pulls(make_pull(2, [played(1, goals=(3, 0))], at(hours=1))) == [
        (1, 3)
    ]
    assert ingest_pulls(make_pull(1, [played(1), played(2)])) == [(1, 3), (2, 1)]


def test_merge_and_validate_commands_report_counts(spark, lake, tmp_path, capsys):
    lake.silver.replace(
        make_df(spark, "silver_fixtures", [make_fixture(1), make_fixture(2, 3, 3)])
    )
    input_path = write_input_file(
        tmp_path, "fixture_updates", [update(1, 1, at(400), goals=(0, 2))]
    )
    for command, expected_output in (
        (["merge-updates", "--data", input_path], "updated|    1"),
        (["merge-features"], "insert|    2"),
        (["validate"], "self_fixture|    1"),
    ):
        assert main([*command, "--lake", lake.root]) == 0
        assert expected_output in capsys.readouterr().out


def test_inventories_and_migrates_legacy_lake(spark, lake, tmp_path, capsys):
    legacy_root = tmp_path / "old"
    snapshot = make_snapshot({"data": {"response": [played(1), played(2)]}})
    snapshot_path = (legacy_root / snapshot["object_key"]).with_name("page2.json")
    snapshot_path.parent.mkdir(parents=True)
    snapshot_path.write_bytes(snapshot["body"])

    assert main(["inventory", "--files", str(legacy_root)]) == 0
    assert " silver|" in capsys.readouterr().out
    assert main(["silver", "--files", str(legacy_root), "--lake", lake.root]) == 0
    assert main(["backfill", "--lake", lake.root]) == 0
    assert values(lake.feature_history.read(), "fixture_id", "home_l5_wins") == [
        (1, 0),
        (2, 1),
    ]


def test_nonexistent_input_path_returns_error(spark, lake, tmp_path, capsys):
    for command, option in (("land", "--data"), ("import-silver", "--source")):
        assert (
            main([command, option, str(tmp_path / "nowhere"), "--lake", lake.root]) == 1
        )
        assert "nowhere" in capsys.readouterr().err


def test_lists_and_runs_queries(spark, messy_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "match_labels: Label every" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "match_labels",
                "--data",
                messy_dir,
                "--out",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert "label_1x2" in spark.read.parquet(str(tmp_path / "out")).columns
