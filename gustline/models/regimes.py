"""Cluster weather readings into four regimes using k-means on standardized temperature, humidity and wind speed.

Clusters are initialized from warm/cool and windy/calm splits instead of random points, so the result is
independent of row partitioning and never worse than those splits. Each iteration is one aggregation.
"""

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    when,
)

from gustline.functions.numbers import is_finite
from gustline.functions.signals import is_valid_humidity, is_valid_speed

SIGNALS = ("temperature", "humidity", "windspeed")
N_REGIMES = 4

_Z_SCORE_COLUMNS = [f"z_{signal}" for signal in SIGNALS]

Centroids = list[tuple[float, ...]]


def _with_standard_scores(readings: DataFrame) -> DataFrame:
    """Add a z-score column for each signal, using 0 for constant signals."""
    stddevs = [
        when(F.min(signal) < F.max(signal), stddev_pop(signal)) for signal in SIGNALS
    ]
    means, stddevs = readings.agg(array(*map(avg, SIGNALS)), array(*stddevs)).first()
    z_scores = {
        name: (col(signal) - mean) / stddev if stddev else lit(0.0)
        for name, signal, mean, stddev in zip(
            _Z_SCORE_COLUMNS, SIGNALS, means, stddevs, strict=True
        )
    }
    return readings.withColumns(z_scores)


def _squared_distances(centroids: Centroids) -> Column:
    def squared_distance_to(centroid: tuple[float, ...]) -> Column:
        deltas = [
            col(name) - coordinate
            for name, coordinate in zip(_Z_SCORE_COLUMNS, centroid, strict=True)
        ]
        return sum(delta * delta for delta in deltas)

    return array(*map(squared_distance_to, centroids))


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _reseed_empty_clusters(scaled: DataFrame, centroids: Centroids) -> Centroids:
    """Add a centroid for each empty cluster, using the reading farthest from its nearest existing centroid."""
    while len(centroids) < N_REGIMES:
        min_distance = array_min(_squared_distances(centroids))
        farthest = (
            scaled.filter(min_distance > 1e-18)
            .orderBy(min_distance.desc(), *_Z_SCORE_COLUMNS)
            .select(_Z_SCORE_COLUMNS)
            .first()
        )
        if farthest is None:
            break
        centroids = [*centroids, tuple(farthest)]
    return centroids


def assign_regimes(
    weather: DataFrame, settled_share: float = 0.98, max_passes: int = 100
) -> DataFrame:
    """Assign each valid weather reading a `regime` from 0 to 3.

    Converges when the fraction of readings nearest to their own cluster's centroid reaches `settled_share`. If that
    takes more than `max_passes` iterations, the last assignment is returned with a `RuntimeWarning`.
    """
    valid = weather.filter(
        is_finite("temperature")
        & is_valid_humidity("humidity")
        & is_valid_speed("windspeed")
    )
    scaled = _with_standard_scores(valid)

    def summarize_clusters(proposed: Column, current: Column) -> list:
        """Collect the size, number of unchanged assignments and centroid of each proposed cluster."""
        grouped = scaled.select(
            *_Z_SCORE_COLUMNS, proposed.alias("regime"), current.alias("current")
        ).groupBy("regime")
        n_unchanged = count_if(col("regime") == col("current")).alias("n_staying")
        return sorted(
            grouped.agg(
                count("*").alias("n"),
                n_unchanged,
                array(*map(avg, _Z_SCORE_COLUMNS)).alias("mean"),
            ).collect()
        )

    regime = 2 * (col("z_temperature") > 0).cast("int") + (col("z_windspeed") > 0).cast(
        "int"
    )
    clusters = summarize_clusters(regime, regime)
    for _ in range(max_passes if clusters else 0):
        centroids = _reseed_empty_clusters(
            scaled, [tuple(cluster.mean) for cluster in clusters]
        )
        was_reseeded = len(centroids) > len(clusters)
        clusters = summarize_clusters(_nearest_centroid(centroids), regime)
        if not was_reseeded and sum(
            c.n_staying for c in clusters
        ) >= settled_share * sum(c.n for c in clusters):
            break
        regime = _nearest_centroid(centroids)
    else:
        if clusters:
            warnings.warn(
                f"the regimes did not settle within {max_passes} passes",
                RuntimeWarning,
                stacklevel=2,
            )
    return scaled.select("deviceId", "timestamp", *SIGNALS, regime.alias("regime"))
