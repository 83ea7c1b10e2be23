"""Exploratory PCA and clustering jobs on the union of train and test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    posexplode,
    posexplode_outer,
    when,
)

from foldsmith.layout import ID, IS_TRAIN
from foldsmith.operators import clustering, density, pca
from foldsmith.sources.tables import Tables, repartition_small_scan
from foldsmith.sources.workspace import Workspace
from foldsmith.storage import materialize


def pca_variance(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Report the explained variance of each of the top `k` principal components."""
    tables = Tables(spark, data_dir)
    return pca.fit_pca(tables.stack, tables.features, k).variance(spark)


def pca_project(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Project every row onto the top `k` principal components and return scores in long format."""
    _, projected_df = _project(spark, data_dir, k)
    return projected_df.select(
        IS_TRAIN, ID, posexplode_outer("scores").alias("component", "score")
    )


def pca_grid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every row to an integer grid cell over the first two principal components."""
    tables = Tables(spark, data_dir)
    grid_df = pca.pca_grid_features(
        tables.stack, pca.fit_pca(tables.stack, tables.features, 2)
    )
    return grid_df.select(IS_TRAIN, ID, "pca_0_0", "pca_0_1")


def hexbin_density(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count rows in hexagonal bins over the first two components and write marginal histograms."""
    scores_df = materialize(_project(spark, data_dir, 2)[1].select("scores"))
    exploded_df = scores_df.select(posexplode("scores").alias("component", "score"))
    marginals_df = density.histogram(exploded_df, "score", n_bins=50, by=["component"])
    Workspace(spark, out_dir).stage_table(marginals_df, "score_histograms")
    return density.hexbin_density(
        scores_df.selectExpr("scores[0] as x", "scores[1] as y"), "x", "y"
    )


def dbscan(
    spark: SparkSession,
    data_dir: str,
    eps: float = 0.3,
    min_samples: int = 10,
    k: int = 50,
) -> DataFrame:
    """Label every row with its DBSCAN cluster, using the top `k` principal components."""
    _, projected_df = _project(spark, data_dir, k)
    return clustering.dbscan(materialize(projected_df), "scores", eps, min_samples)


def dbscan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the core and border points of each DBSCAN cluster, and the noise points."""
    return clustering.dbscan_summary(dbscan(spark, data_dir))


def pca_density_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 50
) -> DataFrame:
    """Run PCA and DBSCAN, then report explained variance and the cluster and noise counts."""
    workspace = Workspace(spark, out_dir)
    components, projected_df = _project(spark, data_dir, k)
    clusters_df = workspace.stage_table(
        clustering.dbscan(materialize(projected_df), "scores"), "clusters"
    )
    is_noise = col("cluster") == clustering.NOISE
    n_clusters, n_noise = clusters_df.agg(
        count_distinct(when(~is_noise, col("cluster"))), count_if(is_noise)
    ).first()
    variance = components.variance(spark).toArrow().to_pydict()
    workspace.report(
        "exploration",
        {
            "variance_ratios": variance["variance_ratio"],
            "total_variance_ratio": variance["cumulative_ratio"][-1],
            "n_clusters": n_clusters,
            "n_noise": n_noise,
        },
    )
    return clusters_df.select(IS_TRAIN, ID, "cluster", "is_core")


def _project(
    spark: SparkSession, data_dir: str, k: int
) -> tuple[pca.PrincipalComponents, DataFrame]:
    tables = Tables(spark, data_dir)
    components = pca.fit_pca(tables.stack, tables.features, k)
    scores = components.scores().alias("scores")
    return components, repartition_small_scan(tables.stack).select(IS_TRAIN, ID, scores)
