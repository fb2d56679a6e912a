"""All-area cluster reports checked by brute force against their centroids."""

import pytest

from countertrends.plans import clusters, continents, panel


def _nearest(slope, centroids):
    distances = [abs(slope - c) for c in centroids]
    best = min(distances)
    return distances.index(best), best


def test_every_area_is_placed_at_its_nearest_final_centroid(spark, data_root):
    folder = f"{data_root}/sf0.001"
    finals = {}
    for r in clusters.trend_cluster_centroids(spark, folder).collect():
        finals.setdefault(r.month_start, [None] * 4)[r.cluster] = r.centroid
    rows = clusters.assign_all_areas_to_clusters(spark, folder).collect()
    assert rows
    for r in rows:
        cluster, distance = _nearest(r.slope, finals[r.month_start])
        assert r.cluster == cluster
        assert r.distance == pytest.approx(distance)


def test_all_area_clusters_are_nearest_and_cover_every_slope(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = clusters.monthly_trend_clusters_all_areas(spark, folder).collect()
    monthly, _ = clusters.monthly_points(spark, folder)
    assert len(rows) == monthly.count()
    centroids = {}
    for r in rows:
        centroids.setdefault(r.month_start, {})[r.cluster] = r.centroid
    slopes = {(r.month_start, r.state, r.country): r.slope for r in monthly.collect()}
    for r in rows:
        by_id = centroids[r.month_start]
        # clusters that received no point keep a centroid that no row shows; skip them
        ids = sorted(by_id)
        cluster, _ = _nearest(slopes[(r.month_start, r.state, r.country)], [by_id[i] for i in ids])
        assert r.cluster == ids[cluster]


def test_clusters_within_each_continent(spark, data_root):
    folder = f"{data_root}/sf0.001"
    slopes = (panel.monthly_state_trends(spark, folder).where("slope IS NOT NULL")
              .join(continents.load_regions(spark, folder), "country").collect())
    groups = {}
    for r in slopes:
        groups.setdefault((r.continent, r.month_start), []).append((-r.slope, r.state, r.country))
    want = {}
    for key, points in groups.items():
        points.sort()
        centres = [-points[j * (len(points) - 1) // 3][0] for j in range(4)]
        for last in [False] * 10 + [True]:
            nearest = [min(range(4), key=lambda j: (abs(centres[j] + p[0]), j)) for p in points]
            if not last:
                for j in range(4):
                    members = [-p[0] for p, c in zip(points, nearest) if c == j]
                    centres[j] = sum(members) / len(members) if members else centres[j]
        want |= {(*key, p[1], p[2]): (c, pytest.approx(centres[c])) for p, c in zip(points, nearest)}
    rows = clusters.continent_monthly_clusters(spark, folder).collect()
    assert {(r.continent, r.month_start, r.state, r.country): (r.cluster, r.centroid) for r in rows} == want
    assert len(rows) == len(slopes) > 0
