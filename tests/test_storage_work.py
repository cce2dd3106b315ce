"""Tests that write jobs avoid unnecessary decoding, computation and shuffles."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import write_input_file, make_fixture, make_df
from tests.comparing import get_query_plan, values
from touchline.jobs.tasks import create_tasks, run_feature_tasks
from touchline.operators import sequences
from touchline.plans.features import build_feature_table
from touchline.queries.silver import csv_sample_export
from touchline.session import MAX_LISTED_FOLDERS_CONF, get_parallelism
from touchline.sources import files, objects
from touchline.sources.small_files import SmallFileStore

RUN_DATE = "2024-03-22"


class CallRecorder(list):
    """Recorded call arguments, pickled as an empty list when a patched class is sent to a task."""

    def __reduce__(self):
        return list, ()


@pytest.fixture
def calls(spark, monkeypatch):
    """Yield a helper that records call arguments, and force the large-table code path."""

    def spy_on(target, name: str) -> list[tuple]:
        recorder = CallRecorder()
        original = getattr(target, name)

        def spy(*args):
            recorder.append(args)
            return original(*args)

        monkeypatch.setattr(target, name, spy)
        return recorder

    spark.conf.set(MAX_LISTED_FOLDERS_CONF, "0")
    yield spy_on
    spark.conf.unset(MAX_LISTED_FOLDERS_CONF)


def make_silver_df(spark, *rows):
    return make_df(spark, "silver_fixtures", list(rows))


def get_parquet_columns_read(read_calls: list[tuple]) -> set[str]:
    return {
        column
        for table, _, columns in read_calls
        if table.file_format == "parquet"
        for column in columns
    }


@pytest.mark.parametrize("mounted", [True, False])
def test_copy_day_overwrites_partitions_regardless_of_file_count(
    spark, lake, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr(files, "mounted_path", lambda *_: None)
    source = lake.silver
    target = lake.folder_table("copies", lake.silver.columns)
    source.replace(
        make_silver_df(
            spark, *(make_fixture(1, league=n, dt=RUN_DATE) for n in range(5))
        )
    )
    source.append(
        make_silver_df(spark, *(make_fixture(2, league=n, dt=RUN_DATE) for n in (0, 1)))
    )
    target.replace(
        make_silver_df(spark, *(make_fixture(8, league=n) for n in (1, 2, 3, 4)))
    )
    target.append(make_silver_df(spark, make_fixture(9, league=2)))
    target.copy_day(
        source,
        RUN_DATE,
        make_silver_df(spark, *(make_fixture(0, league=n) for n in range(4))),
    )
    assert values(target.read(), "league", "fixture_id") == [
        *((0, 1), (0, 2), (1, 1), (1, 2)),
        *((2, 1), (3, 1), (4, 8)),
    ]
    assert source.read().count() == 7


def test_feature_tasks_skip_skew_detection_and_decode_one_column(spark, lake, calls):
    current_df = make_silver_df(
        spark,
        make_fixture(1),
        make_fixture(2),
        make_fixture(1, league=8, goals=(None, 1)),
    )
    split_hot_calls = calls(sequences, "split_hot")
    read_calls = calls(SmallFileStore, "read")
    report_df = run_feature_tasks(lake, current_df, create_tasks(current_df, RUN_DATE))
    assert values(report_df, "outcome", "rows_stored") == [
        ("failed", 0),
        ("written", 2),
    ]
    assert (
        get_parquet_columns_read(read_calls) == {"label_ou25"} and not split_hot_calls
    )


def test_sample_export_shuffles_once_and_writes_one_file(spark, tmp_path, calls):
    for start in (0, 1):
        data_dir = write_input_file(
            tmp_path, "silver_fixtures", [make_fixture(n) for n in range(start, 120, 2)]
        )
    write_calls = calls(SmallFileStore, "replace")
    assert values(csv_sample_export(spark, data_dir), "fixture_id") == [
        (n,) for n in range(50)
    ]
    ((table, written_df, _),) = write_calls
    assert get_query_plan(written_df).count("Exchange hashpartitioning") == 1
    assert len(list(Path(table.root).rglob("*.csv"))) == 1


def test_only_large_files_use_dictionary_encoding_and_full_statistics(spark, lake):
    lake.silver.replace(
        make_silver_df(
            spark, make_fixture(1), *(make_fixture(n, league=8) for n in range(600))
        )
    )
    for league, is_large in ((7, False), (8, True)):
        (path,) = Path(lake.silver.path, f"league={league}").rglob("*.parquet")
        chunks = pq.read_metadata(path).row_group(0).to_dict()["columns"]
        columns = {chunk["path_in_schema"]: chunk for chunk in chunks}
        assert columns["league_id"]["has_dictionary_page"] == is_large
        assert columns["league_id"]["is_stats_set"] == is_large
        assert columns["status_short"]["is_stats_set"]


def test_objects_are_listed_with_one_task_per_core_and_read_in_size_based_batches(
    spark, tmp_path
):
    bodies = {
        f"{n}.json": bytes([n]) * (5 << 20 if n % 9 == 4 else n) for n in range(30)
    }
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        listing_df = objects.list_objects(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert listing_df.rdd.getNumPartitions() == get_parallelism(spark)
    assert (
        dict(
            values(objects.with_bodies(listing_df, str(tmp_path)), "object_key", "body")
        )
        == bodies
    )


@pytest.mark.parametrize(
    ("count", "size", "tasks"), [(20_000, 500, 4), (1100, 1 << 20, 9)]
)
def test_repartition_by_size_packs_many_small_or_few_large_files_per_task(
    spark, count, size, tasks
):
    listing_df = spark.range(count).selectExpr("id", f"{size}L AS size_bytes")
    assert objects.repartition_by_size(listing_df).rdd.getNumPartitions() == tasks
