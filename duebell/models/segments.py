"""K-means patron segmentation, so that notice policy can differ by segment.

K-means is sensitive to initialisation, and many restarts on the full dataset would cost hundreds
of passes. Spark therefore first aggregates the patrons into a fixed-size grid (a coreset), the
restarts run on that grid, and the best result is refined on the full dataset. The grid follows
Har-Peled and Mazumdar, "On coresets for k-means and k-median clustering", 2004.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from duebell.clock import DEFAULT_RUN, Run
from duebell.functions.dates import date_literal
from duebell.operators import joins, relations
from duebell.sources.tables import Source, Tables, open_tables
from duebell.storage.scratch import materialize

log = logging.getLogger(__name__)

ACTIVITY_FEATURES = ("loans", "overdue_loans", "holds", "debt")
SCALED_FEATURE_COLUMNS = [f"{name}_axis" for name in ACTIVITY_FEATURES]

# At most 14**4 cells per centroid, regardless of the number of patrons
GRID_STEPS = 14
# Rebuild a finer grid while the within-cell scatter exceeds this fraction of the k-means cost.
MAX_WITHIN_CELL_SCATTER = 0.1
MAX_GRID_ITERATIONS = 8
NUM_RESTARTS = 30
MAX_ITERATIONS = 30
TOLERANCE = 1e-3

Centroids = list[list[float]]


def patron_segments(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    segments: int = 5,
    seed: int = 0,
    max_grids: int = MAX_GRID_ITERATIONS,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Assign each patron a ``segment`` from standardised logs of loans, overdues, holds and debt.

    Runs at most ``max_grids`` grid iterations and ``max_passes`` refinement iterations, each of
    which scans all patrons. Logs a warning if either limit is reached before convergence.
    """
    features_df = _standardise_features(
        materialize(_build_activity_features(open_tables(spark, source), run))
    )
    initial_centroids = _initialise_centroids(
        features_df, segments, np.random.default_rng(seed), max_grids
    )
    segment = _nearest_centroid(
        _refine_centroids(features_df, initial_centroids, max_passes)
    )["segment"]
    return features_df.select(
        "patron_id", "loans", "overdue_loans", "holds", segment.alias("segment")
    )


def fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means with k-means++ restarts and return the best run's cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids) ** 2).sum(axis=2)

    def fit_once() -> tuple[float, np.ndarray]:
        centroids, sampling_weights = np.empty((0, points.shape[1])), weights
        while len(centroids) < num_clusters and sampling_weights.sum() > 0:
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        cost = np.inf
        while True:
            distances = squared_distances(centroids)
            previous_cost = cost
            cost = weights @ distances.min(axis=1)
            if cost >= previous_cost * (1 - TOLERANCE):
                return cost, centroids
            cluster_masks = [
                distances.argmin(axis=1) == index for index in range(len(centroids))
            ]
            centroids = np.array(
                [np.average(points[m], 0, weights[m]) for m in cluster_masks if m.any()]
            )

    return min((fit_once() for _ in range(NUM_RESTARTS)), key=lambda result: result[0])


def _build_activity_features(tables: Tables, run: Run) -> DataFrame:
    is_overdue = F.col("due_day") < date_literal(run.day)
    loan_counts = (
        relations.loans(tables["checkout"], run.zone)
        .groupBy("patron_id")
        .agg(F.count("*").alias("loans"), F.count_if(is_overdue).alias("overdue_loans"))
    )
    patrons = relations.patrons(tables).join(loan_counts, "patron_id", "left")
    return (
        joins.join_count(patrons, relations.holds(tables), "patron_id", "holds")
        .withColumn("debt", F.greatest(F.col("owed_amt").cast("double"), F.lit(0.0)))
        .fillna(0, ["loans", "overdue_loans"])
        .select("patron_id", *ACTIVITY_FEATURES)
    )


def _standardise_features(activity_df: DataFrame) -> DataFrame:
    log_cols = [F.log1p(name) for name in ACTIVITY_FEATURES]
    stddevs = [F.when(F.min(col) < F.max(col), F.stddev_pop(col)) for col in log_cols]
    means, stddevs = activity_df.agg(
        F.array([F.avg(col) for col in log_cols]), F.array(stddevs)
    ).first()
    return activity_df.withColumns(
        {
            name: (col - mean) / stddev if stddev else F.lit(0.0)
            for name, col, mean, stddev in zip(
                SCALED_FEATURE_COLUMNS, log_cols, means, stddevs
            )
        }
    )


def _initialise_centroids(
    features_df: DataFrame, num_clusters: int, rng: np.random.Generator, max_grids: int
) -> Centroids:
    centroids = [[0.0] * len(SCALED_FEATURE_COLUMNS)]
    grid_scale = 1.0
    for _ in range(max_grids):
        grid = _aggregate_grid_cells(features_df, centroids, grid_scale)
        if not grid:
            break
        cell_means, cell_sizes, cell_scatter = map(np.array, zip(*grid))
        cost, best_centroids = fit_weighted_kmeans(
            cell_means, cell_sizes, num_clusters, rng
        )
        centroids = best_centroids.tolist()
        if cell_scatter.sum() <= MAX_WITHIN_CELL_SCATTER * cost:
            break
        grid_scale = float(
            np.sqrt(
                (cost + cell_scatter.sum())
                / cell_sizes.sum()
                / len(SCALED_FEATURE_COLUMNS)
            )
        )
    else:
        log.warning("the grid is still coarse after max_grids=%d", max_grids)
    return centroids


def _aggregate_grid_cells(
    features_df: DataFrame, centroids: Centroids, grid_scale: float
) -> list[Row]:
    """Collect the mean, size and scatter of each non-empty cell. Cells shrink near a centroid."""
    centroid = F.lit(centroids)[F.col("segment")]
    offsets = [
        F.asinh((F.col(name) - centroid[index]) / grid_scale)
        for index, name in enumerate(SCALED_FEATURE_COLUMNS)
    ]
    buckets = [
        F.width_bucket(offset, F.lit(-2), F.lit(2.5), GRID_STEPS - 2)
        for offset in offsets
    ]
    scatter = F.count("*") * sum(F.var_pop(name) for name in SCALED_FEATURE_COLUMNS)
    cells = (
        features_df.withColumn("segment", _nearest_centroid(centroids)["segment"])
        .groupBy("segment", *buckets)
        .agg(
            _mean_feature_vector(), F.count("*").alias("size"), scatter.alias("scatter")
        )
    )
    return sorted(cells.select("mean", "size", "scatter").collect())


def _refine_centroids(
    features_df: DataFrame, initial_centroids: Centroids, max_passes: int
) -> Centroids:
    """Run Lloyd's algorithm on all rows until the cost stops improving or a cluster is empty."""
    best_centroids = initial_centroids
    best_cost = np.inf
    centroids = initial_centroids
    for _ in range(max_passes):
        clusters = (
            features_df.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.segment")
            .agg(_mean_feature_vector(), F.sum("nearest.distance").alias("cost"))
            .collect()
        )
        cost = sum(cluster.cost for cluster in clusters)
        if len(clusters) < len(initial_centroids) or cost >= best_cost * (
            1 - TOLERANCE
        ):
            break
        best_centroids = centroids
        best_cost = cost
        centroids = sorted(cluster.mean for cluster in clusters)
    else:
        log.warning("the segments have not settled after max_passes=%d", max_passes)
    return best_centroids


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``segment``)."""

    def build_candidate_sql(index: int, centroid: list[float]) -> str:
        terms = [
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(SCALED_FEATURE_COLUMNS, centroid)
        ]
        return f"({' + '.join(terms)} AS distance, {index} AS segment)"

    candidates = ", ".join(
        build_candidate_sql(index, centroid) for index, centroid in enumerate(centroids)
    )
    return F.expr(f"array_min(array({candidates}))")


def _mean_feature_vector() -> Column:
    return F.array([F.avg(name) for name in SCALED_FEATURE_COLUMNS]).alias("mean")
