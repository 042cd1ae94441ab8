"""Zones of similar temperature against ordinary k-means from random starts."""

import datetime as dt

import numpy as np

from windvane.operators.responses import observations
from windvane.plans.zones import climate_zones, daily_profiles, group_profiles
from windvane.sources.tables import read_responses


def _least_error(points: np.ndarray, zones: int) -> float:
    random, errors = np.random.default_rng(1), []
    for _ in range(10):
        centres = points[random.choice(len(points), min(zones, len(points)), replace=False)]
        for _ in range(50):
            own = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[own == z].mean(axis=0) if (own == z).any() else centres[z] for z in range(len(centres))])
        errors.append(((points - centres[own]) ** 2).sum())
    return min(errors)


def test_zones_are_near_and_numbered_from_the_coldest(spark, mid_dir):
    profiles = {r["loc_id"]: r["profile"] for r in daily_profiles(observations(read_responses(spark, mid_dir))).collect()}
    rows = climate_zones(spark, mid_dir).collect()
    assert sorted(r["loc_id"] for r in rows) == sorted(profiles)
    points, zones = np.array([profiles[r["loc_id"]] for r in rows]), np.array([r["zone"] for r in rows])
    assert set(zones.tolist()) == set(range(1, zones.max() + 1)) and zones.max() <= 8
    assert np.allclose(points.mean(axis=1), [r["mean_temp"] for r in rows])
    centres = np.array([points[zones == z].mean(axis=0) for z in range(1, zones.max() + 1)])
    assert (np.diff(centres.mean(axis=1)) > 0).all()
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (distances.min(axis=1) >= distances[np.arange(len(points)), zones - 1] - 1e-9).mean() >= 0.99
    assert distances[np.arange(len(points)), zones - 1].sum() <= 1.5 * _least_error(points, 8)


def test_locations_without_all_hours_take_no_part(spark):
    def hours(loc_id, count, temp):
        return [(loc_id, dt.datetime(2026, 3, 5 + h // 24, h % 24), temp) for h in range(count)]

    rows = [*hours(1, 24, 5.0), *hours(2, 23, 5.0), *hours(3, 48, 9.0), *hours(4, 24, None), *hours(None, 24, 1.0), *hours(5, 24, 5.0)]
    obs = spark.createDataFrame(rows, "loc_id long, obs_ts timestamp_ntz, temp double")
    zones = {r["loc_id"]: (r["zone"], r["mean_temp"]) for r in group_profiles(daily_profiles(obs), 8).collect()}
    assert zones == {1: (1, 5.0), 5: (1, 5.0), 3: (2, 9.0)}
    assert group_profiles(daily_profiles(obs), 1).where("zone = 1").count() == 3
    assert group_profiles(daily_profiles(obs.limit(0)), 8).count() == 0
