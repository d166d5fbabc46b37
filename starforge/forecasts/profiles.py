"""Cluster clubs into playing profiles by goals scored, goals conceded and draw rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, when

from starforge.matches import valid_games, unpivot_home_away
from starforge.scratch import materialize_with_metrics
from starforge.sinks.warehouse import Warehouse

FEATURES = ("scored_per_game", "conceded_per_game", "draw_share")


def club_clusters(
    games: DataFrame,
    warehouse: Warehouse,
    n_clusters: int = 5,
    min_games: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Assign a k-means `cluster` to each club with at least `min_games` games.

    Features are standardized before clustering. Writes each cluster's size and centroid, in the
    original feature units, to `club_cluster_centres`.
    """
    clubs, metrics = materialize_with_metrics(
        unpivot_home_away(valid_games(games))
        .groupBy("club_id")
        .agg(
            count("*").alias("played"),
            avg("goals_for").alias("scored_per_game"),
            avg("goals_against").alias("conceded_per_game"),
            avg((col("margin") == 0).cast("int")).alias("draw_share"),
        )
        .filter(col("played") >= min_games)
        .drop("played"),
        means=array(*map(avg, FEATURES)),
        spreads=array(*map(_stddev_or_null, FEATURES)),
    )
    scaled_features = [
        (col(name) - mean) / stddev
        for name, mean, stddev in zip(FEATURES, metrics["means"], metrics["spreads"])
        if stddev
    ]
    if scaled_features:
        features_df = clubs.withColumn(
            "features", array_to_vector(array(*scaled_features))
        )
        model = KMeans(k=n_clusters, seed=seed, predictionCol="cluster").fit(
            features_df
        )
        clustered_df = model.transform(features_df).drop("features")
    else:
        clustered_df = clubs.withColumn("cluster", lit(0))
    centroids_df = clustered_df.groupBy("cluster").agg(
        count("*").alias("n_clubs"), *(avg(name).alias(name) for name in FEATURES)
    )
    warehouse.replace({"club_cluster_centres": centroids_df})
    return clustered_df


def _stddev_or_null(feature: str) -> Column:
    """Return the standard deviation, or null for a constant feature to avoid rounding noise."""
    return when(F.min(feature) < F.max(feature), stddev_pop(feature))
