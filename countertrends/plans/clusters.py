"""Monthly trend clusters: Lloyd's k-means and library k-means on slopes.

Per calendar month the steepest monthly trends (50 by default) are put
into four clusters.  Lloyd's version is deterministic: centroid j starts
at the point ranked ``1 + j*(n-1) div 3`` (steepest first, ties by state
then country), then ten rounds of assignment and mean update follow, and
the points are assigned once more to the final centroids.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countertrends.operators import kmeans as KM
from countertrends.operators.ranking import trend_order
from countertrends.operators.ranking import top_trends_per_month as rank_top_trends_per_month
from countertrends.operators.trends import monthly_trend
from countertrends.plans.continents import read_regions
from countertrends.plans.panel import TOP_TRENDS_PER_MONTH, panel_series
from countertrends.session import new_run_dir
from countertrends.sources.results import read_result, write_result

K = 4
ITERATIONS = 10
ML_SEED = 1
RANDOM_SEED = 7
FIT_THREADS = 8
MONTH = ["month_start", "month"]
CLUSTERS_SCHEMA = "month_start date, month int, state string, country string, cluster int"


def monthly_points(spark: SparkSession, tables_dir: str):
    """Non-null monthly slopes of every area, and the number of months."""
    series, axis = panel_series(spark, tables_dir)
    monthly = monthly_trend(series, axis).filter(F.col("slope").isNotNull())
    return monthly, len(axis.months())


def top_points(spark: SparkSession, tables_dir: str, top: int = TOP_TRENDS_PER_MONTH):
    monthly, months = monthly_points(spark, tables_dir)
    return rank_top_trends_per_month(monthly, top), months


def written_monthly_points(spark: SparkSession, tables_dir: str):
    """Every area's monthly slope, written once for reports that reuse it."""
    monthly, months = monthly_points(spark, tables_dir)
    return KM.materialize(monthly, "monthly-points"), months


def written_top_points(spark: SparkSession, tables_dir: str, top: int = TOP_TRENDS_PER_MONTH):
    """The monthly top points written once to the checkpoint folder.

    Seeds, every k-means round and the final assignment then read this
    small table instead of recomputing the panel.
    """
    points, months = top_points(spark, tables_dir, top)
    return KM.materialize(points, "top-points"), months


def trend_cluster_seeds(spark: SparkSession, tables_dir: str, k: int = K,
                        top: int = TOP_TRENDS_PER_MONTH) -> DataFrame:
    points, _ = top_points(spark, tables_dir, top)
    return KM.ranked_seeds(points, MONTH, "slope", k).select(*MONTH, "cluster", "centroid")


def lloyd_top(spark: SparkSession, tables_dir: str, k: int = K, iterations: int = ITERATIONS,
              top: int = TOP_TRENDS_PER_MONTH, monthly=None, written=None):
    """Lloyd's k-means on the monthly top points (``written`` ones, or taken from ``monthly``, when given)."""
    if written is not None:
        points, months = written
    elif monthly is None:
        points, months = written_top_points(spark, tables_dir, top)
    else:
        monthly, months = monthly
        points = KM.materialize(rank_top_trends_per_month(monthly, top), "top-points")
    seeds = KM.ranked_seeds(points, MONTH, "slope", k)
    return KM.lloyd(points, seeds, MONTH, "slope", iterations, group_bound=months, k=k,
                    points_written=True)


def trend_cluster_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, centroids = lloyd_top(spark, tables_dir)
    return centroids.select(*MONTH, "cluster", "centroid", "size")


def monthly_trend_clusters_frame(spark: SparkSession, tables_dir: str, written=None) -> DataFrame:
    assigned, _ = lloyd_top(spark, tables_dir, written=written)
    return assigned.select(*MONTH, "state", "country", "cluster")


def monthly_trend_clusters(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The cluster report, written as a headerless CSV result and read back."""
    path = out_path or new_run_dir(spark, "monthly_trend_clusters")
    write_result(monthly_trend_clusters_frame(spark, tables_dir), path)
    return read_result(spark, path, CLUSTERS_SCHEMA)


def assign_all_areas_to_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every area's monthly slope placed at the nearest final top-50 centroid."""
    monthly, months = written_monthly_points(spark, tables_dir)
    _, centroids = lloyd_top(spark, tables_dir, monthly=(monthly, months))
    centroids = KM.materialize(centroids.select(*MONTH, "cluster", "centroid"), "final-centroids")
    assigned = KM.assign(monthly, centroids, MONTH, "slope", group_bound=months)
    return assigned.select(*MONTH, "state", "country", "slope", "cluster", "distance")


def monthly_trend_clusters_all_areas(spark: SparkSession, tables_dir: str, k: int = K,
                                     iterations: int = ITERATIONS) -> DataFrame:
    """Lloyd's k-means per month over every area's slope (no top cut)."""
    monthly, months = written_monthly_points(spark, tables_dir)
    ranked = KM.global_ranks(monthly, MONTH, trend_order())
    seeds = KM.ranked_seeds(ranked, MONTH, "slope", k)
    assigned, _ = KM.lloyd(monthly, seeds, MONTH, "slope", iterations, group_bound=months, k=k,
                           points_written=True)
    return assigned.select(*MONTH, "state", "country", "cluster", "centroid")


def lloyd_clusters_random_seeds(spark: SparkSession, tables_dir: str, seed: int = RANDOM_SEED,
                                k: int = K, iterations: int = ITERATIONS) -> DataFrame:
    """Lloyd's k-means on the monthly top 50 with k seeded random draws per month."""
    points, months = written_top_points(spark, tables_dir)
    seeds = KM.random_seeds(points, MONTH, "slope", k, seed, ["state", "country"])
    assigned, _ = KM.lloyd(points, seeds, MONTH, "slope", iterations, group_bound=months, k=k,
                           points_written=True)
    return assigned.select(*MONTH, "state", "country", "slope", "cluster", "centroid")


def _ml_models(points: DataFrame, k: int, max_iter: int, seed: int):
    """One library k-means fit per month on that month's top points."""
    # At most one row per calendar month of the date axis.
    months = sorted(r[0] for r in points.select("month_start").distinct().collect())

    def fit(start):
        month_points = points.filter(F.col("month_start") == F.lit(start))
        return start, KM.ml_kmeans_fit(month_points, "slope", k, max_iter, seed)

    # The fits are independent Spark jobs; submitting them from a few
    # threads lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=min(FIT_THREADS, max(1, len(months)))) as pool:
        models = list(pool.map(fit, months))
    return models


def _predict_each_month(models, points: DataFrame) -> DataFrame:
    frames = [KM.ml_predict(model, points.filter(F.col("month_start") == F.lit(start)), "slope")
              for start, model in models]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def monthly_trend_clusters_ml(spark: SparkSession, tables_dir: str, k: int = K,
                              max_iter: int = ITERATIONS, seed: int = ML_SEED, written=None) -> DataFrame:
    """Library k-means per month on the top points; ids renumbered by descending centre."""
    points, _ = written or written_top_points(spark, tables_dir)
    return _predict_each_month(_ml_models(points, k, max_iter, seed), points).select(*MONTH, "state", "country", "cluster")


def predict_clusters_ml(spark: SparkSession, tables_dir: str, k: int = K,
                        max_iter: int = ITERATIONS, seed: int = ML_SEED) -> DataFrame:
    """Each month's fitted model applied to every area's slope of that month."""
    series, axis = panel_series(spark, tables_dir)
    monthly = KM.materialize(monthly_trend(series, axis).filter(F.col("slope").isNotNull()), "monthly-points", "month_start")
    points = KM.materialize(rank_top_trends_per_month(monthly, TOP_TRENDS_PER_MONTH), "ml-points")
    return _predict_each_month(_ml_models(points, k, max_iter, seed), monthly).select(*MONTH, "state", "country", "slope", "cluster")


def continent_monthly_clusters(spark: SparkSession, tables_dir: str, k: int = K, iterations: int = ITERATIONS) -> DataFrame:
    """Lloyd's k-means over every area's slope, for each continent and month by itself."""
    monthly, months = monthly_points(spark, tables_dir)
    regions = read_regions(spark, tables_dir).where(F.col("continent").isNotNull())
    points = KM.materialize(monthly.join(regions, "country"), "continent-points")
    group = ["continent", *MONTH]
    seeds = KM.ranked_seeds(KM.global_ranks(points, group, trend_order()), group, "slope", k)
    groups = months * regions.select("continent").distinct().count()
    assigned, _ = KM.lloyd(points, seeds, group, "slope", iterations, group_bound=groups, k=k, points_written=True)
    return assigned.select(*group, "state", "country", "slope", "cluster", "centroid")
