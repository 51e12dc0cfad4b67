"""K-means on 2D points with deterministic initialisation.

MLlib's k-means starts from random centres, so its clusters vary with the partitioning and may be
worse than equal-frequency binning. This version starts from those bins and can only improve on them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    greatest,
    hypot,
    least,
    lit,
)

from frostline.operators.scans import running_row_count
from frostline.operators.timeline import Timeline

Point = tuple[float, float]

# Iteration stops when at most this fraction of the points would be reassigned to another cluster.
REASSIGNMENT_TOLERANCE = 0.01


def cluster(
    points: DataFrame, key: str, x: str, y: str, num_clusters: int
) -> DataFrame:
    """Add ``cluster_no`` (1-based, by ascending centre) and ``centre`` (the cluster mean).

    Clusters are never empty, so fewer are returned if there are too few distinct points. ``points``
    is aggregated once per iteration, so it should be materialised.
    """
    num_points = points.count()
    if not num_points:
        return points.withColumns({"cluster_no": lit(1), "centre": array(x, y)})
    initial_centres = _initial_centres(points, key, x, y, num_clusters, num_points)
    centres, means = _refine_centres(
        points, x, y, initial_centres, num_clusters, REASSIGNMENT_TOLERANCE * num_points
    )
    nearest = _nearest_centre(x, y, centres)
    labels = [sorted(means).index(mean) + 1 for mean in means]
    means_array = array(*(lit(list(mean)) for mean in means))
    return points.withColumns(
        {"cluster_no": lit(labels)[nearest], "centre": means_array[nearest]}
    )


def _refine_centres(
    points: DataFrame,
    x: str,
    y: str,
    centres: list[Point],
    num_clusters: int,
    max_reassigned: float,
) -> tuple[list[Point], list[Point]]:
    """Run Lloyd's algorithm and return the final centres and the mean of each one's points."""
    stats = _compute_cluster_stats(points, x, y, centres, centres)
    while True:
        means = [(row.x, row.y) for row in stats]
        if len(stats) < num_clusters and (
            new_centre := _find_farthest_point(points, x, y, centres, stats)
        ):
            centres = [*means, new_centre]
            stats = _compute_cluster_stats(points, x, y, centres, centres)
            continue
        centres = [centres[row.number] for row in stats]
        new_stats = _compute_cluster_stats(points, x, y, means, centres)
        if sum(row.newcomers for row in new_stats) <= max_reassigned:
            return centres, means
        centres, stats = means, new_stats


def _initial_centres(
    points: DataFrame, key: str, x: str, y: str, num_clusters: int, num_points: int
) -> list[Point]:
    """Return the means of equal-frequency bins over ``x + y``; earlier bins take the remainder."""
    bin_size, remainder = divmod(num_points, num_clusters)
    bin_starts = [i * bin_size + min(i, remainder) + 1 for i in range(num_clusters)]
    timeline = Timeline.of(
        points.withColumn("_along", col(x) + col(y)), [], ["_along", key]
    )
    bin_id = sum((col("_rank") >= start).cast("int") for start in bin_starts)
    means = (
        timeline.scan(_rank=running_row_count())
        .rows.groupBy(bin_id)
        .agg(avg(x), avg(y))
    )
    return [(mean_x, mean_y) for _, mean_x, mean_y in sorted(means.collect())]


def _compute_cluster_stats(
    points: DataFrame,
    x: str,
    y: str,
    centres: Sequence[Point],
    previous_centres: Sequence[Point],
) -> list[Row]:
    """Return each non-empty cluster's mean, reassignment count and whether its points differ."""
    is_reassigned = col("number") != _nearest_centre(x, y, previous_centres)
    stats_df = (
        points.withColumn("number", _nearest_centre(x, y, centres))
        .groupBy("number")
        .agg(
            _clamped_mean(x).alias("x"),
            _clamped_mean(y).alias("y"),
            count_if(is_reassigned).alias("newcomers"),
            ((F.min(x) < F.max(x)) | (F.min(y) < F.max(y))).alias("is_mixed"),
        )
    )
    return sorted(stats_df.collect())


def _clamped_mean(column: str) -> Column:
    """Aggregate to the mean, clamped to [min, max] so that it is exact for identical values."""
    return least(greatest(avg(column), F.min(column)), F.max(column))


def _find_farthest_point(
    points: DataFrame, x: str, y: str, centres: Sequence[Point], stats: Sequence[Row]
) -> Point | None:
    """Return the point farthest from its nearest mean, or None if no cluster can be split."""
    splittable_ids = [row.number for row in stats if row.is_mixed]
    distance = array_min(_distances(x, y, [(row.x, row.y) for row in stats]))
    candidates = points.filter(
        _nearest_centre(x, y, centres).isin(splittable_ids) & (distance > 0)
    )
    farthest = candidates.orderBy(distance.desc(), x, y).select(x, y).first()
    return tuple(farthest) if farthest else None


def _nearest_centre(x: str, y: str, centres: Sequence[Point]) -> Column:
    distances = _distances(x, y, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _distances(x: str, y: str, centres: Sequence[Point]) -> Column:
    return array(*(hypot(col(x) - cx, col(y) - cy) for cx, cy in centres))
