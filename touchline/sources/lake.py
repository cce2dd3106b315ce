"""Data lake layout: the tables that the jobs store under a single root."""

from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from touchline.schemas import (
    CHECK_COLUMNS,
    FEATURE_COLUMNS,
    PROVENANCE_COLUMNS,
    SEASON_KEYS,
    SEASON_COLUMNS,
    SILVER_COLUMNS,
    ColumnTypes,
)
from touchline.session import apply_runtime_defaults
from touchline.sources.files import Commit
from touchline.sources.folders import CSV, JSON, TEXT, FolderTable
from touchline.sources.scopes import Scope
from touchline.sources.versioned import KeyedTable, ResultTable
from touchline.workspace import unique_dir_path

REJECTED_PULLS = {
    "pull_id": "bigint",
    **SEASON_COLUMNS,
    "fetched_at": "timestamp",
    "http_status": "int",
    "outcome": "string",
    "detail": "string",
}
BRONZE_FAULTS = {
    "league": "bigint",
    "dt": "string",
    "object_key": "string",
    "item_pos": "int",
    "fault": "string",
    "fractional_fields": "array<string>",
}
BRONZE_FILES = {
    "object_key": "string",
    "league": "bigint",
    "dt": "string",
    "body": "binary",
}
CLEAN = {"dt": "string", **SILVER_COLUMNS}
UNLABELLED = {"league": "bigint", "dt": "string", **SILVER_COLUMNS}


class Lake:
    """The tables under `root`. An optional `scope` restricts reads of the data layers."""

    def __init__(self, spark: SparkSession, root: str, scope: Scope = Scope()):
        self.spark = apply_runtime_defaults(spark)
        self.root = root.rstrip("/")
        self.scope = scope
        self._made_versions: dict[str, list[Commit]] = {}

        scoped_table = partial(self.folder_table, scope=scope)
        self.bronze = scoped_table(
            "bronze/fixtures", {"document": "string"}, file_format=TEXT
        )
        self.silver = scoped_table("silver/fixtures", SILVER_COLUMNS)
        self.silver_with_provenance = replace(
            self.silver, columns={**SILVER_COLUMNS, **PROVENANCE_COLUMNS}
        )
        self.features = scoped_table(
            "features/fixtures", FEATURE_COLUMNS, never_null="label_ou25"
        )
        self.feature_history = replace(
            self.features, path=self.path("features/history")
        )
        self.bronze_files = self.folder_table(
            "bronze/files", BRONZE_FILES, by=["season"]
        )

        validation_table = partial(scoped_table, by=SEASON_KEYS, never_null="dt")
        self.clean = validation_table("silver/valid", CLEAN)
        self.offending = validation_table(
            "quarantine/invalid", {**CLEAN, "rules": "array<string>"}
        )

        sidecar_table = partial(scoped_table, few_rows=True)
        self.silver_samples = sidecar_table(
            "silver/samples", SILVER_COLUMNS, file_format=CSV
        )
        self.feature_samples = sidecar_table(
            "features/samples",
            FEATURE_COLUMNS,
            file_format=CSV,
            never_null="label_ou25",
        )
        self.feature_checks = sidecar_table(
            "features/checks", CHECK_COLUMNS, file_format=JSON
        )

        self.rejected_pulls = self.folder_table(
            "quarantine/pulls", REJECTED_PULLS, by=["dt"]
        )
        self.bronze_faults = self.folder_table(
            "quarantine/bronze", BRONZE_FAULTS, by=["season"]
        )
        self.unlabelled = self.folder_table(
            "quarantine/unlabelled", UNLABELLED, by=["season"]
        )

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared directory."""
        return cls(spark, unique_dir_path(spark, "lake"))

    def path(self, name: str) -> str:
        """Return the path of `name` under the lake root."""
        return f"{self.root}/{name}"

    def folder_table(self, name: str, columns: ColumnTypes, **options) -> FolderTable:
        """Return a partitioned table under the lake root."""
        return FolderTable(self.spark, self.path(name), columns, **options)

    def keyed_table(
        self, name: str, columns: ColumnTypes, keys: list[str], **options
    ) -> KeyedTable:
        """Return a table that supports upserts, clustered by its season and league keys."""
        clustered_by = [key for key in ("season", "league") if key in keys]
        return KeyedTable(
            self.spark, self.path(name), columns, keys, clustered_by, **options
        )

    def running_table(
        self, name: str, columns: ColumnTypes, keys: list[str], **options
    ) -> KeyedTable:
        """Return a keyed table for incremental merges that deletes its own superseded versions."""
        own_versions = self._made_versions.setdefault(name, [])
        return self.keyed_table(
            name, columns, keys, own_versions=own_versions, **options
        )

    def result_table(self, name: str) -> ResultTable:
        """Return a table that is overwritten in full, or only within the lake's scope."""
        return ResultTable(self.spark, self.path(name), self.scope)
