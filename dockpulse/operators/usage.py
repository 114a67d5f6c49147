"""Groups of stations with a similar typical day, by k-means.

Candidate centres come from many starts on a bounded sample of profiles; the
best of them are then refined together over all stations until nothing improves.
Each refinement is one pass, in which a task returns its groups' sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOURS = 24
MAX_GROUPS = 5
# Profiles that the starts are tried on, starts tried, and how many of their results are refined over all stations.
SAMPLE, STARTS, REFINED = 2_000, 200, 3


def station_profiles(hour_of_day_profile: DataFrame) -> DataFrame:
    """Each station's mean availability for the hours 0 to 23, as an array.

    Missing hours take the mean of the others; a station without any has null.
    """
    by_hour = [F.max(F.when(F.col("hour_of_day") == hour, F.col("mean_availability_pct"))) for hour in range(HOURS)]
    known = hour_of_day_profile.groupBy("bike_point_id").agg(F.array(*by_hour).alias("known"), F.avg("mean_availability_pct").alias("mean"))
    filled = F.transform("known", lambda value: F.coalesce(value, F.col("mean")))
    return known.select("bike_point_id", F.when(F.col("mean").isNotNull(), filled).alias("profile"))


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre and its squared distance to it."""
    squares = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return squares.argmin(axis=1), squares.min(axis=1)


def _started(points: np.ndarray, groups: int, random: np.random.Generator) -> tuple[float, np.ndarray]:
    """One start of k-means: centres drawn by their distance to those before, then moved to their groups' means."""
    centres = points[random.integers(len(points))][None, :]
    while len(centres) < groups:
        squares = _nearest(points, centres)[1]
        if not squares.any():
            break
        centres = np.vstack([centres, points[random.choice(len(points), p=squares / squares.sum())]])
    error = np.inf
    while True:
        nearest, squares = _nearest(points, centres)
        if squares.sum() >= error * (1 - 1e-12):
            return squares.sum(), centres
        error = squares.sum()
        centres = np.array([points[nearest == group].mean(axis=0) for group in np.unique(nearest)])


def _square(profile: Column, centre: Column) -> Column:
    return F.aggregate(F.zip_with(profile, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, square: total + square)


def _assigned(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    """Profiles with the number of the nearest centre and the squared distance to it."""
    squares = F.array(*(_square(F.col("profile"), F.lit(centre.tolist())) for centre in centres))
    return profiles.withColumn("squares", squares).withColumn("square", F.array_min("squares")).withColumn(
        "usage_group", (F.array_position("squares", F.col("square")) - 1).cast("int")).drop("squares")


def _group_sums(profiles: DataFrame, starts: list[np.ndarray]) -> list[np.ndarray]:
    """For each start a row per centre: its stations, the sum of their squared distances, and the sums of their profiles."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(centres), 2 + HOURS)) for centres in starts]
        for batch in batches:
            points = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, HOURS)
            for total, centres in zip(totals, starts):
                nearest, squares = _nearest(points, centres)
                np.add.at(total, nearest, np.column_stack([np.ones(len(points)), squares, points]))
        yield pa.RecordBatch.from_pydict({"start": range(len(starts)), "sums": [total.ravel() for total in totals]})

    found = [np.zeros((len(centres), 2 + HOURS)) for centres in starts]
    for row in profiles.select("profile").mapInArrow(sums, "start long, sums array<double>").collect():
        found[row.start] += np.reshape(row.sums, (-1, 2 + HOURS))
    return found


def _refined(profiles: DataFrame, starts: list[np.ndarray]) -> np.ndarray:
    """The best centres that any of the starts leads to."""
    errors, ended = [np.inf] * len(starts), []
    while starts:
        going = []
        for error, centres, sums in zip(errors, starts, _group_sums(profiles, starts)):
            total, used = sums[:, 1].sum(), sums[sums[:, 0] > 0]
            if total >= error * (1 - 1e-9):
                ended.append((total, centres))
            else:
                going.append((total, used[:, 2:] / used[:, :1]))
        errors, starts = [total for total, _ in going], [centres for _, centres in going]
    return min(ended, key=lambda end: end[0])[1]


def usage_groups(hour_of_day_profile: DataFrame, groups: int = MAX_GROUPS, seed: int = 1) -> DataFrame:
    """At most ``groups`` groups of stations by their typical day.

    ``distance`` is a station's distance to the mean profile of its group.  A
    station without any availability belongs to no group.
    """
    every = station_profiles(hour_of_day_profile).checkpoint()
    profiles = every.where(F.col("profile").isNotNull())
    sample = np.array([row.profile for row in profiles.orderBy(F.xxhash64("bike_point_id"), "bike_point_id").limit(SAMPLE).collect()])
    if not len(sample):
        return every.select("bike_point_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (("usage_group", "int"), ("group_size", "long"), ("distance", "double"))))
    random = np.random.default_rng(seed)
    starts = sorted((_started(sample, groups, random) for _ in range(STARTS)), key=lambda start: start[0])
    distinct = {round(error, 6): centres for error, centres in reversed(starts)}
    centres = _refined(profiles, [distinct[error] for error in sorted(distinct)[:REFINED]])
    assigned = _assigned(profiles, centres).drop("square")
    means = assigned.groupBy("usage_group").agg(F.count("*").alias("group_size"), F.array(*(F.avg(F.col("profile")[hour]) for hour in range(HOURS))).alias("centre"))
    return every.select("bike_point_id").join(assigned.join(means, "usage_group"), "bike_point_id", "left").select(
        "bike_point_id", "usage_group", "group_size", F.sqrt(_square(F.col("profile"), F.col("centre"))).alias("distance"))
