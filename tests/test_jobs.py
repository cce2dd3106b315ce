"""Test the lake output of batch jobs, including reruns, failure recovery and empty input."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    at,
    make_fixture,
    make_df,
    make_api_item,
    played,
    make_pull,
    make_snapshot,
)
from tests.comparing import get_query_plan, values
from tests.stopping import stopped
from touchline.jobs import tasks
from touchline.jobs.all_layers import run_all_layers
from touchline.jobs.landing import land_pulls
from touchline.plans import bronze, landing, staging
from touchline.plans.features import build_feature_table
from touchline.queries.features import silver_to_features
from touchline.queries.quality import silver_quality_report
from touchline.sources.folders import FolderTable

RUN_DATE = "2024-04-01"


def read_part_files(path: str) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in Path(path).rglob("part-*")}


def test_landing_preserves_raw_responses_and_is_append_only(spark, lake):
    body = '{"response":\n[{"id": 1.50}]}'
    pulls = [
        make_pull(1, [], at(microseconds=7), body=body),
        make_pull(2, [], http_status=502, body="x" * 400),
    ]
    land_pulls(lake, make_df(spark, "api_pulls", pulls))
    initial_files = read_part_files(lake.bronze.path)
    (document,) = initial_files.values()
    assert json.loads(document, parse_float=str) == {
        "object_key": make_snapshot(b"", "20230801T180000", dt="2023-08-01")[
            "object_key"
        ],
        "pull_id": 1,
        "endpoint": "fixtures",
        "params": {"league": 7, "season": 2023, "status": None},
        "fetched_at_utc": "2023-08-01T18:00:00.000007+00:00",
        "data": {"response": [{"id": "1.50"}]},
    }

    new_pulls = [make_pull(3, [], at(microseconds=9)), make_pull(4, [], at(seconds=1))]
    land_pulls(lake, make_df(spark, "api_pulls", pulls + new_pulls))
    assert initial_files.items() < read_part_files(lake.bronze.path).items()
    assert lake.bronze.read().count() == 2
    assert values(lake.rejected_pulls.read(), "pull_id", "http_status", "detail") == [
        (2, 502, "x" * 300)
    ]


def test_landing_deduplicates_pulls_without_shuffling_bodies(spark, messy_dir):
    pulls_df = spark.read.parquet(f"{messy_dir}/api_pulls.parquet")
    selected_df = landing.select_pulls_to_land(landing.classify_pulls(pulls_df))
    assert (
        "body" not in selected_df.columns
        and get_query_plan(selected_df).count("FileScan") == 1
    )
    # The only shuffle handles the few pulls that were logged twice.
    assert (
        get_query_plan(landing.build_envelopes(pulls_df, selected_df)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_landing_succeeds_after_run_with_only_failed_pulls(spark, lake):
    land_pulls(lake, make_df(spark, "api_pulls", [make_pull(1, [], http_status=429)]))
    assert lake.bronze.read().count() == lake.bronze.folders().count() == 0
    land_pulls(lake, make_df(spark, "api_pulls", [make_pull(2, [played(1)])]))
    assert lake.bronze.read().count() == lake.rejected_pulls.read().count() == 1


def test_failed_silver_task_writes_nothing_and_does_not_affect_other_tasks(spark, lake):
    rows = [
        make_snapshot([played(1)], dt="tmp"),
        make_snapshot([played(1), 5], league=8, dt="tmp"),
    ]
    snapshots_df = make_df(
        spark, "bronze_snapshots", [*rows, make_snapshot([played(2)])]
    )
    report_df = tasks.run_silver_tasks(
        lake, snapshots_df, tasks.create_tasks(snapshots_df, RUN_DATE, dt="tmp")
    )
    assert values(report_df, "league", "outcome") == [(7, "written"), (8, "failed")]
    assert values(lake.silver.read(), "league", "dt", "fixture_id") == [(7, "tmp", 1)]
    assert not lake.bronze_faults.exists()


def test_reports_requests_for_missing_partitions(spark, lake):
    lake.silver.replace(
        make_df(spark, "silver_fixtures", [make_fixture(1, league=7000)])
    )
    seasons_df = make_df(
        spark,
        "silver_fixtures",
        [make_fixture(1, league=700), make_fixture(1, league=7000)],
    )
    assert values(
        tasks.read_requested_partitions(lake, tasks.create_tasks(seasons_df, RUN_DATE)),
        "league",
    ) == [(7000,)]
    assert values(lake.result_table("reports/unmatched_requests").read(), "league") == [
        (700,)
    ]


def test_pipeline_resumes_after_failure_in_each_stage(spark, lake):
    pulls = [
        make_pull(1, [played(1), played(2), 0, played(3, goals=(None, None))]),
        make_pull(2, [played(1, goals=(0, 4))], at(hours=1)),
        make_pull(3, [], http_status=429),
        make_pull(4, [played(9)], league=8),
    ]

    def run_pipeline():
        return run_all_layers(
            make_df(spark, "api_pulls", pulls), lake.root, RUN_DATE, league=7
        )

    for method_name, layer in (
        ("append", "bronze"),
        ("replace", "silver"),
        ("replace", "features"),
    ):
        with stopped(FolderTable, method_name, f"{layer}/fixtures", after=True):
            run_pipeline()
    assert values(run_pipeline(), "fixture_id", "label_1x2", "home_l5_losses") == [
        (1, "2", 0),
        (2, "1", 1),
    ]
    audit_tables = (
        lake.rejected_pulls,
        lake.bronze_faults,
        lake.unlabelled,
        lake.feature_checks,
    )
    counts = [
        table.read().count() for table in (lake.bronze, lake.silver, *audit_tables)
    ]
    assert counts == [2, 3, 1, 1, 1, 1]
    assert values(lake.result_table("reports/silver_summary").read(), "row_count") == [
        (3,)
    ]
    assert values(
        lake.result_table("reports/feature_labels").read(), "checks_rows"
    ) == [(2,), (2,)]

    files_before_rerun = read_part_files(lake.root)
    assert (
        run_pipeline().count() == 2 and read_part_files(lake.root) == files_before_rerun
    )
    pulls.append(make_pull(5, [played(5)], at(hours=2)))
    assert run_pipeline().count() == 3


def test_strict_cast_rejects_fractional_values(spark):
    staged_df = make_df(
        spark,
        "staged_fixtures",
        [make_snapshot(b"") | {"item_pos": 4, "goals_home": "1.5"}],
    )
    assert (
        staging.cast_staged_rows(staged_df.replace("1.5", "1.0"), strict=True).count()
        == 1
    )
    with pytest.raises(Exception, match="Fractional goals_home in item 4"):
        staging.cast_staged_rows(staged_df, strict=True).count()
