"""Tests for data lake tables and the shared checkpoint directory."""

import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.building import make_fixture, make_df
from tests.comparing import get_query_plan, values
from touchline.errors import TouchlineError
from touchline.queries import inputs
from touchline.schemas import FOLDER_KEYS
from touchline.session import apply_runtime_defaults
from touchline.sources.lake import Lake
from touchline.sources.objects import list_objects
from touchline.sources.scopes import Scope
from touchline.sources.versioned import KeyedTable
from touchline.workspace import materialize, get_shared_dir


def test_read_opens_only_requested_partitions(spark, lake):
    rows = [
        make_fixture(1, league=league, dt=dt) for league in (1, 2) for dt in ("a", "b")
    ]
    lake.silver.replace(make_df(spark, "silver_fixtures", rows))
    # Deliberately corrupted for the test: opening this file would fail the read.
    next(Path(lake.silver.path).glob("league=1/*/dt=b/part-*")).write_text("damaged")

    requested_df = make_df(spark, "silver_fixtures", [rows[0], rows[3]])
    assert values(lake.silver.read(requested_df), "league", "dt", "fixture_id") == [
        (1, "a", 1),
        (2, "b", 1),
    ]
    assert lake.silver.folders().count() == 4
    assert Lake(spark, lake.root, Scope(league=2)).silver.read_latest().count() == 1
    assert Lake(spark, lake.root, Scope(season=1999)).silver.read().count() == 0


def test_old_date_partitions_are_dynamically_pruned(spark, tmp_path):
    df = make_df(
        spark, "silver_fixtures", [make_fixture(1, dt="a"), make_fixture(2, dt="b")]
    )
    df.write.partitionBy(FOLDER_KEYS).parquet(str(tmp_path / "silver_fixtures.parquet"))
    current_df = inputs.read_current_silver(spark, str(tmp_path))
    assert "dynamicpruningexpression(dt" in get_query_plan(current_df)
    assert values(current_df, "fixture_id") == [(2,)]


def test_as_arranged_writes_without_repartitioning(spark, lake):
    df = make_df(spark, "silver_fixtures", [make_fixture(n) for n in range(40)])
    df = materialize(df.repartition(3, "fixture_id")).rows

    def write_and_count_files(input_df):
        lake.silver.as_arranged().replace(input_df)
        assert values(lake.silver.read(), "fixture_id") == values(df, "fixture_id")
        return lake.silver.listing().count()

    assert write_and_count_files(df) == 3
    assert write_and_count_files(materialize(lake.silver.arrange(df)).rows) == 1


def test_partition_value_is_not_treated_as_glob(spark, lake):
    partition_value = "copy {1} [a*?] 50% \\"
    lake.silver.replace(
        make_df(spark, "silver_fixtures", [make_fixture(1, dt=partition_value)])
    )
    assert values(lake.silver.read_latest(), "dt", "fixture_id") == [
        (partition_value, 1)
    ]


@pytest.mark.parametrize("existing", [[], [make_fixture(5)]])
def test_failed_write_leaves_table_unchanged(spark, lake, existing):
    if existing:
        lake.silver.replace(make_df(spark, "silver_fixtures", existing))
    # The partition directory name exceeds filesystem limits, so the write fails partway through.
    df = make_df(
        spark, "silver_fixtures", [make_fixture(1), make_fixture(2, dt="9" * 5000)]
    )
    with pytest.raises(Exception, match="9999"):
        lake.silver.replace(df)
    assert values(lake.silver.read(), "fixture_id") == [
        (row["fixture_id"],) for row in existing
    ]


def test_keyed_table_preserves_merge_history_across_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), {"id": "bigint", "version": "int"}, ["id"], max_changes=2
    )
    (tmp_path / "000000000001-full-aborted").mkdir()
    expected_state, expected_snapshots = {}, []
    for version in range(5):
        upserts_df = spark.range(version, version + 3).selectExpr(
            "id", f"{version} AS version"
        )
        table.merge(
            upserts_df, deletes=spark.range(version - 1, version + 1), version=version
        )
        expected_state.pop(version - 1, None)
        expected_state.update(dict.fromkeys(range(version, version + 3), version))
        expected_snapshots.append(sorted(expected_state.items()))
    table.merge(spark.range(99).selectExpr("id", "-1 AS version"), version=4)

    assert [
        values(table.read(before=n + 1), "id", "version") for n in range(5)
    ] == expected_snapshots
    assert len(list(tmp_path.glob("*-full-*/_SUCCESS"))) == 2


def test_small_merges_do_not_rewrite_large_keyed_table(spark, tmp_path):
    columns = {"id": "bigint", "value": "bigint"}
    table = KeyedTable(spark, str(tmp_path), columns, ["id"], ["id"], max_changes=2)
    table.merge(spark.range(50_000).selectExpr("id", "xxhash64(id) AS value"))
    for version in range(1, 7):
        upserts_df = spark.range(version, version + 2).selectExpr(
            "id", f"{version}L AS value"
        )
        table.merge(upserts_df, deletes=spark.range(version - 1, version))

    assert len(list(tmp_path.glob("*-full-*"))) == 1
    assert table.read().count() == 50_000 - 6
    matched_df = table.matching(spark.range(8))
    assert values(matched_df, "id", "value") == [(6, 6), (7, 6)]
    assert "LessThanOrEqual(id,7)" in get_query_plan(matched_df)
    assert values(table.matching(spark.range(6), before=5), "id", "value") == [
        (4, 4),
        (5, 4),
    ]


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), {"id": "bigint"}, ["id"], max_changes=1)
    table.merge(spark.range(1))
    writer = replace(table, own_versions=[])
    for version in range(1, 9):
        writer.merge(spark.range(version, version + 1))

    assert [int(path.name[:12]) for path in sorted(tmp_path.iterdir())] == [0, 6, 7, 8]
    assert (writer.read().count(), writer.read(before=8).count()) == (9, 8)


def test_append_does_not_commit_files_staged_by_killed_job(spark, lake):
    lake.silver.append(make_df(spark, "silver_fixtures", [make_fixture(1)]))
    table_path = Path(lake.silver.path)
    # This is where Hadoop leaves a finished task's files if the job dies before its commit.
    shutil.copytree(
        table_path / "league=7",
        table_path / "_temporary/0/task_1_0001_m_000000/league=8",
    )
    lake.silver.append(make_df(spark, "silver_fixtures", [make_fixture(2)]))
    assert values(lake.silver.read(), "league", "fixture_id") == [(7, 1), (7, 2)]


def test_list_objects_finds_files_recursively(spark, tmp_path):
    sizes = {"top.txt": 1, "a/b/empty": 0, "a/b/c/d/e/f/g/deep file.json": 3}
    for key, size in sizes.items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(b"x" * size)
    listing_df = list_objects(spark, str(tmp_path))
    assert values(listing_df, "object_key", "size_bytes") == sorted(sizes.items())


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_dir(session) == "hdfs:///shared"
    with pytest.raises(TouchlineError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_runtime_defaults_apply_without_overriding_existing_settings():
    settings = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    conf = SimpleNamespace(get=settings.get, set=settings.__setitem__)
    context = SimpleNamespace(master="yarn", defaultParallelism=4000)
    apply_runtime_defaults(SimpleNamespace(sparkContext=context, conf=conf))
    assert settings["spark.sql.adaptive.forceOptimizeSkewedJoin"] == "false"
    assert settings["spark.sql.parquet.columnarReaderBatchSize"] == "256"
    assert settings["spark.sql.shuffle.partitions"] == "16000"
