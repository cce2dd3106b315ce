"""Command-line interface: run a job on a lake, or a built-in query on a folder of input tables."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchline.errors import MissingInputError, TouchlineError
from touchline.jobs import daily, features, landing, reports, silver, takeover, tasks
from touchline.jobs.all_layers import run_all_layers
from touchline.models.predictions import publish_predictions
from touchline.models.tuning import tune_outcome
from touchline.plans import catalog
from touchline.plans.silver import filter_valid_matches
from touchline.queries import inputs
from touchline.queries.listing import get_all_queries
from touchline.schemas import SEASON_KEYS
from touchline.session import create_session
from touchline.sources.lake import Lake
from touchline.sources.objects import list_objects
from touchline.sources.scopes import Scope
from touchline.sources.tables import read_table, stream_table
from touchline.streaming import activity, alerts, fixtures, layers
from touchline.streaming.runner import run_available_now

_MAX_DISPLAY_ROWS = 20
_NO_DATA_MESSAGE = (
    "season(s) had no readable data in their latest folder and were left out"
)

# Each streaming job and its source table. None means the job reads the lake's bronze layer.
_STREAMS = {
    "bronze": (layers.keep_bronze, "api_pulls"),
    "silver": (layers.keep_silver, None),
    "silver-from-snapshots": (layers.keep_silver, "bronze_snapshots"),
    "pull-health": (activity.count_calls, "api_pulls"),
    "fixture-state": (fixtures.keep_fixture_states, "fixture_updates"),
    "team-form": (fixtures.keep_team_form, "fixture_updates"),
    "result-conflicts": (alerts.watch_conflicts, "fixture_updates"),
    "missing-results": (alerts.watch_missing_results, "fixture_updates"),
    "sessions": (activity.keep_sessions, "fixture_updates"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.command(args)
    except TouchlineError as error:
        print(f"touchline: {error}", file=sys.stderr)
        return 1
    return 0


def _cmd_run(args: argparse.Namespace) -> None:
    """Run all layers, from API calls to features and reports; resumes an interrupted run."""
    pulls_df = inputs.read_pulls(_get_session(), args.data)
    run_all_layers(pulls_df, args.lake, args.run_date, args.league, args.season)
    _show(_open_lake(args).result_table("reports/feature_labels").read())


def _cmd_land(args: argparse.Namespace) -> None:
    """Land logged API calls in bronze."""
    landing.land_pulls(_open_lake(args), inputs.read_pulls(_get_session(), args.data))


def _cmd_silver(args: argparse.Namespace) -> None:
    """Build silver from the lake's bronze layer, or from a directory tree of JSON files."""
    lake = _open_lake(args)
    if args.files:
        snapshots_df = takeover.file_snapshots(lake, args.files, args.dt)
    else:
        snapshots_df = landing.read_bronze_snapshots(lake, args.dt)
    report_df = silver.build_silver(lake, snapshots_df, args.strict)
    _show_report_or_fail(report_df, "bronze day(s) had faults and were not built")


def _cmd_features(args: argparse.Namespace) -> None:
    """Build features from each season's latest silver partition, in the lake or in pandas files."""
    lake = _open_lake(args)
    if args.source:
        report_df = takeover.features_from_silver_files(
            lake, args.source, args.run_date
        )
        _show_report_or_fail(report_df, _NO_DATA_MESSAGE)
        return
    silver_df = lake.silver.read_latest()
    if not args.strict:
        features.build_features(lake, silver_df, args.run_date)
        return
    report_df = tasks.run_feature_tasks(
        lake, silver_df, tasks.create_tasks(silver_df, args.run_date)
    )
    _show_report_or_fail(
        report_df, "season(s) had results without a score and were not built"
    )


def _cmd_refresh(args: argparse.Namespace) -> None:
    """Refresh features, feature history, the live table and validation results from silver."""
    lake = _open_lake(args)
    history_df = lake.silver.read_as_stored()
    updates_df = read_table(lake.spark, args.data, "fixture_updates")
    daily.refresh_lake(
        history_df, updates_df, lake.root, args.run_date, args.league, args.season
    )
    _show(daily.control_totals(lake).groupBy("table_name").sum("row_count"))


def _cmd_backfill(args: argparse.Namespace) -> None:
    """Backfill features for every new or changed silver partition."""
    lake = _open_lake(args)
    print(
        f"Built {features.backfill_features(lake, lake.silver.read_as_stored())} folder(s)."
    )


def _cmd_inventory(args: argparse.Namespace) -> None:
    """Show the next job to run for each season of a legacy file-based lake."""
    _show(
        catalog.compute_freshness(list_objects(_get_session(), args.files)).orderBy(
            SEASON_KEYS
        )
    )


def _cmd_import_bronze(args: argparse.Namespace) -> None:
    """Compact a directory tree of small bronze files into one table, and build silver from it."""
    report_df = takeover.import_bronze_files(_open_lake(args), args.files)
    _show(report_df.groupBy("outcome").count())


def _cmd_import_silver(args: argparse.Namespace) -> None:
    """Import silver partitions written by pandas."""
    _show_report_or_fail(
        takeover.import_silver(_open_lake(args), args.source), _NO_DATA_MESSAGE
    )


def _cmd_import_features(args: argparse.Namespace) -> None:
    """Import feature partitions written by pandas, along with their checks files."""
    _show(takeover.import_features(_open_lake(args), args.source).labels)


def _cmd_merge_updates(args: argparse.Namespace) -> None:
    """Merge polled updates into the lake's live copy of current silver."""
    lake = _open_lake(args)
    updates_df = lake.scope.of(read_table(lake.spark, args.data, "fixture_updates"))
    _show(
        silver.merge_updates(lake, lake.silver.read_latest(), updates_df)
        .groupBy("action")
        .count()
    )


def _cmd_merge_features(args: argparse.Namespace) -> None:
    """Update the current features table, writing only the rows that changed."""
    lake = _open_lake(args)
    _show(
        features.merge_features(lake, lake.silver.read_latest())
        .groupBy("action")
        .count()
    )


def _cmd_validate(args: argparse.Namespace) -> None:
    """Split current silver into clean and quarantine tables, and count violations per rule."""
    lake = _open_lake(args)
    _, quarantined_df = reports.validate_silver(lake, lake.silver.read_latest())
    _show(quarantined_df.selectExpr("explode(rules) AS rule").groupBy("rule").count())


def _cmd_report(args: argparse.Namespace) -> None:
    """Write and show the data quality reports for silver and features."""
    lake = _open_lake(args)
    silver_report = reports.report_silver(lake, lake.silver.read_latest())
    feature_report = reports.report_features(lake)
    for df in (
        silver_report.summary,
        silver_report.statuses,
        silver_report.samples,
        feature_report.labels,
    ):
        _show(df)
    print(f"Form columns: {feature_report.form_columns}")


def _cmd_tune(args: argparse.Namespace) -> None:
    """Tune form window length and regularization, and save the best outcome model."""
    lake = _open_lake(args)
    _show(tune_outcome(lake, filter_valid_matches(lake.silver.read_latest())))


def _cmd_predict(args: argparse.Namespace) -> None:
    """Train on all finished matches and publish probabilities for the unplayed ones."""
    lake = _open_lake(args)
    _show(
        publish_predictions(lake, lake.silver.read_latest(), args.run_date, args.tuned)
    )


def _cmd_stream(args: argparse.Namespace) -> None:
    """Run a streaming job once over the available data, or continuously on a trigger interval."""
    job, table = _STREAMS[args.job]
    lake = Lake(_get_session(), args.lake)
    if table is None:
        writer = job(lake, layers.stream_bronze_snapshots(lake))
    elif args.data:
        writer = job(lake, stream_table(lake.spark, args.data, table))
    else:
        raise MissingInputError(
            f"This stream follows {table}; name its folder in --data."
        )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _cmd_query(args: argparse.Namespace) -> None:
    """Run a built-in query."""
    result_df = get_all_queries()[args.query](_get_session(), args.data)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        _show(result_df)


def _cmd_queries(args: argparse.Namespace) -> None:
    """List the built-in queries, or describe one of them."""
    if args.about:
        print(inspect.getdoc(get_all_queries()[args.about]))
        return
    for name, query in get_all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or create_session()


def _open_lake(args: argparse.Namespace) -> Lake:
    return Lake(_get_session(), args.lake, Scope(args.league, args.season))


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _show_report_or_fail(report_df: DataFrame, error_message: str) -> None:
    """Show the report. If any rows failed, show only those, untruncated, and raise an error."""
    failed_df = report_df.where("outcome = 'failed'")
    if count := failed_df.count():
        failed_df.show(_MAX_DISPLAY_ROWS, truncate=False)
        raise TouchlineError(f"{count} {error_message}.")
    _show(report_df)


def _parse_date(text: str) -> str:
    return date.fromisoformat(text).isoformat()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def make_option(name: str, **kwargs) -> argparse.ArgumentParser:
        parent_parser = argparse.ArgumentParser(add_help=False)
        parent_parser.add_argument(name, **kwargs)
        return parent_parser

    def add_command(
        name: str, handler: Callable, *options: argparse.ArgumentParser
    ) -> None:
        subparser = subparsers.add_parser(
            name, parents=options, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)

    data = make_option(
        "--data", required=True, help="folder that holds the input tables"
    )
    lake = make_option("--lake", required=True, help="root of the lake")
    scope = [
        make_option(f"--{name}", type=int, help=f"only this {name}")
        for name in SEASON_KEYS
    ]
    run_date = make_option(
        "--run-date",
        type=_parse_date,
        default=inputs.today(),
        help="default: today in UTC",
    )
    strict = make_option(
        "--strict", action="store_true", help="fail a season instead of quarantining"
    )
    query_kwargs = {"choices": list(get_all_queries()), "metavar": "NAME"}

    add_command("run", _cmd_run, data, lake, *scope, run_date)
    add_command("land", _cmd_land, data, lake, *scope)
    add_command(
        "silver",
        _cmd_silver,
        lake,
        *scope,
        strict,
        make_option(
            "--dt", help="the bronze day to build from; default: each season's latest"
        ),
        make_option("--files", help="root of a tree with one JSON file per snapshot"),
    )
    feature_options = argparse.ArgumentParser(add_help=False)
    mode_group = feature_options.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--strict", action="store_true", help="fail a season with unscored results"
    )
    mode_group.add_argument(
        "--source", help="build from the pandas files in these league= folders"
    )
    add_command("features", _cmd_features, lake, *scope, run_date, feature_options)
    add_command("refresh", _cmd_refresh, data, lake, *scope, run_date)
    add_command("backfill", _cmd_backfill, lake, *scope)
    legacy_lake = make_option(
        "--files", required=True, help="root of a lake of named files"
    )
    add_command("inventory", _cmd_inventory, legacy_lake)
    add_command("import-bronze", _cmd_import_bronze, legacy_lake, lake, *scope)
    source = make_option(
        "--source", required=True, help="folder that holds the league= folders"
    )
    add_command("import-silver", _cmd_import_silver, source, lake, *scope)
    add_command("import-features", _cmd_import_features, source, lake, *scope)
    add_command("merge-updates", _cmd_merge_updates, data, lake, *scope)
    add_command("merge-features", _cmd_merge_features, lake, *scope)
    add_command("validate", _cmd_validate, lake, *scope)
    add_command("report", _cmd_report, lake, *scope)
    add_command("tune", _cmd_tune, lake, *scope)
    tuned = make_option(
        "--tuned", action="store_true", help="use the outcome model stored by 'tune'"
    )
    add_command("predict", _cmd_predict, lake, *scope, run_date, tuned)
    add_command(
        "stream",
        _cmd_stream,
        make_option("job", choices=list(_STREAMS)),
        make_option(
            "--data",
            help="folder that holds the input tables; 'silver' follows the lake",
        ),
        lake,
        make_option(
            "--every", help="keep running at this interval, such as '1 minute'"
        ),
    )
    out = make_option("--out", help="write the result as Parquet to this new folder")
    add_command("query", _cmd_query, make_option("query", **query_kwargs), data, out)
    add_command(
        "queries", _cmd_queries, make_option("about", nargs="?", **query_kwargs)
    )
    return parser
