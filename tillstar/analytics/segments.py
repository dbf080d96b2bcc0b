"""Customer segmentation with k-means on orders, revenue and refunds.

The features are heavy-tailed, so each is transformed with ``ln(1 + x)`` and then standardised. The model is a
table with one row per segment: its centroid, and the means and scales used for standardisation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.functions.casts import literal
from tillstar.functions.numbers import clamp_min, exact_mean, or_zero
from tillstar.measures.evaluate import evaluate
from tillstar.model.star import Star, open_star
from tillstar.operators.frames import aggregate, derive, literal_frame, project
from tillstar.session import materialize, scratch_path
from tillstar.sources.warehouse import Table

FEATURE_COLUMNS = ("total_orders", "total_revenue", "total_refunds")
LOG_FEATURE_EXPRS = [f"log1p({clamp_min(name)})" for name in FEATURE_COLUMNS]
MODEL_SCHEMA = (
    "segment bigint, centre array<double>, means array<double>, scales array<double>"
)


def _array_expr(values: Iterable[str]) -> str:
    return f"array({', '.join(values)})"


def _scaled_features_expr(means: Sequence[float], scales: Sequence[float]) -> str:
    return _array_expr(
        f"({x} - {literal(mean)}) * {literal(scale)}"
        for x, mean, scale in zip(LOG_FEATURE_EXPRS, means, scales)
    )


def _nearest_centroid_expr(centroids: Mapping[int, Sequence[float]]) -> str:
    """Return the label of the centroid nearest to ``point``. Ties break on coordinates, so relabelling is safe."""
    candidates = []
    for rank, label in enumerate(sorted(centroids, key=centroids.get)):
        distance = " + ".join(
            f"pow(point[{axis}] - {literal(value)}, 2)"
            for axis, value in enumerate(centroids[label])
        )
        candidates.append(
            f"struct({distance} AS distance, {rank} AS place, {label}L AS label)"
        )
    return f"array_min({_array_expr(candidates)}).label"


def fit_segments(
    customers: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Fit at most ``num_segments`` segments, numbered from 1 in ascending order of mean revenue."""
    spark = customers.sparkSession
    means_expr = _array_expr(f"avg({x})" for x in LOG_FEATURE_EXPRS)
    scales_expr = _array_expr(
        f"if(min({x}) < max({x}), try_divide(1, stddev_pop({x})), 0)"
        for x in LOG_FEATURE_EXPRS
    )
    count, means, scales = project(
        customers, "count(*)", means_expr, scales_expr
    ).first()
    if not count:
        return literal_frame(spark, [], MODEL_SCHEMA)

    points = derive(customers, point=_scaled_features_expr(means, scales))
    vectors = points.select(array_to_vector(col("point")).alias("features"))
    kmeans_model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(
        vectors
    )
    centroids = {
        label: centroid.tolist()
        for label, centroid in enumerate(kmeans_model.clusterCenters())
    }
    cluster_revenue = aggregate(
        points,
        [f"{_nearest_centroid_expr(centroids)} AS label"],
        revenue=exact_mean("total_revenue"),
    )
    by_revenue = sorted((row.revenue, row.label) for row in cluster_revenue.collect())
    model = [
        {
            "segment": segment_id,
            "centre": centroids[label],
            "means": means,
            "scales": scales,
        }
        for segment_id, (_, label) in enumerate(by_revenue, start=1)
    ]
    return literal_frame(spark, model, MODEL_SCHEMA)


def assign_segments(customers: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each customer to the segment with the nearest centroid."""
    segments = model.collect()
    if not segments:
        return derive(customers, segment="bigint(NULL)")
    points = derive(
        customers, point=_scaled_features_expr(segments[0].means, segments[0].scales)
    )
    return derive(
        points,
        segment=_nearest_centroid_expr({row.segment: row.centre for row in segments}),
    ).drop("point")


def customer_segments(
    spark: SparkSession, source: str | Star, model_dir: str | None = None
) -> DataFrame:
    """Fit five segments on customers with orders, save the model in ``model_dir`` and return their assignments."""
    lifetime_totals = evaluate(
        open_star(spark, source), FEATURE_COLUMNS, ["customer.customer_id"]
    )
    buyers = lifetime_totals.dropna(subset=["customer_id", "total_orders"])
    buyers = materialize(derive(buyers, total_refunds=or_zero("total_refunds")))
    model = Table(spark, model_dir or scratch_path(spark, "segments"))
    model.replace(fit_segments(buyers).coalesce(1))
    return assign_segments(buyers, model.read())
