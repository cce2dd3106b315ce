"""End-to-end pipeline from API responses to features and data quality reports."""

import logging
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.jobs.features import build_features
from touchline.jobs.landing import land_pulls, read_bronze_snapshots
from touchline.jobs.reports import report_features, report_silver
from touchline.jobs.silver import build_silver
from touchline.sources import files
from touchline.sources.lake import Lake
from touchline.sources.scopes import Scope
from touchline.workspace import materialize

log = logging.getLogger(__name__)


def run_all_layers(
    pulls_df: DataFrame,
    root: str,
    run_date: str,
    league: int | None = None,
    season: int | None = None,
) -> DataFrame:
    """Land API pulls, build silver and features, write both reports and return the run's features.

    Each stage reads only persisted upstream output and writes a marker file on completion.
    A rerun with the same pulls and arguments resumes at the first stage without a marker.
    All stages are idempotent, so it is safe to rerun one that partially completed.
    """
    lake = Lake(pulls_df.sparkSession, root, Scope(league, season))
    # Features and the report scan silver repeatedly. Materialize it to read its many files once.
    get_latest_silver = cache(lambda: materialize(lake.silver.read_latest()).rows)
    stages = {
        "bronze": lambda: land_pulls(lake, pulls_df),
        "silver": lambda: build_silver(lake, read_bronze_snapshots(lake)),
        "features": lambda: build_features(lake, get_latest_silver(), run_date),
        "silver_report": lambda: report_silver(lake, get_latest_silver()),
        "feature_report": lambda: report_features(lake),
    }
    scope = "_".join(
        "all" if value is None else str(value) for value in (league, season)
    )
    run_dir = lake.path(
        f"runs/{run_date}_{scope}_{_fingerprint_pulls(lake.scope.of(pulls_df))}"
    )
    for name, stage in stages.items():
        marker = f"{run_dir}/{name}.done"
        if files.exists(lake.spark, marker):
            log.info("Stage %s is already done.", name)
            continue
        log.info("Running stage %s.", name)
        stage()
        files.touch(lake.spark, marker)
    return lake.features.read().where(col("dt") == run_date).drop("dt")


def _fingerprint_pulls(pulls_df: DataFrame) -> str:
    """Hash the pull ids so that new pulls on the same day start a new run."""
    checksum = "sum(CAST(xxhash64(pull_id) AS decimal(20,0)))"
    return pulls_df.selectExpr(f"md5(concat_ws(':', count(*), {checksum}))").first()[0]
