"""Clustering of team seasons by playing style."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, xxhash64

from touchline.operators.sides import explode_appearances
from touchline.plans.silver import filter_plausible_scores
from touchline.schemas import SEASON_KEYS, TEAM_KEYS
from touchline.workspace import materialize

NUM_CLUSTERS = 6
MIN_MATCHES = 5

_STYLE_FEATURES = {
    "gf_avg": "avg(gf)",
    "ga_avg": "avg(ga)",
    "draw_rate": "avg(int(win_int = 0))",
}
_SEED = 7
_POINTS_PER_TASK = 50_000


def cluster_team_styles(matches: DataFrame) -> DataFrame:
    """Cluster team seasons by k-means on standardised goals for, goals against and draw rate."""
    agg_exprs = (expr(f"{sql} AS {name}") for name, sql in _STYLE_FEATURES.items())
    team_stats = (
        explode_appearances(filter_plausible_scores(matches), SEASON_KEYS)
        .groupBy(TEAM_KEYS)
        .agg(count("*").alias("played"), *agg_exprs)
        .where(f"played >= {MIN_MATCHES}")
    )
    materialized = materialize(team_stats)
    if materialized.count == 0:
        return materialized.rows.withColumn("cluster_id", lit(0))
    # Seeded k-means initialisation depends on partitioning and row order, so derive both from the data.
    n_partitions = materialized.count // _POINTS_PER_TASK + 1
    points = materialize(
        materialized.rows.repartition(
            n_partitions, xxhash64(*TEAM_KEYS)
        ).sortWithinPartitions(TEAM_KEYS)
    )
    stages = [
        VectorAssembler(inputCols=list(_STYLE_FEATURES), outputCol="traits"),
        StandardScaler(inputCol="traits", outputCol="features", withMean=True),
        KMeans(
            k=NUM_CLUSTERS, seed=_SEED, maxIter=30, tol=0.01, predictionCol="cluster_id"
        ),
    ]
    model = Pipeline(stages=stages).fit(points.rows)
    return model.transform(points.rows).select(*team_stats.columns, "cluster_id")
