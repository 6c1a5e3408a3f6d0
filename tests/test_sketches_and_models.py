"""Approximate statistics within their stated error, sites against brute force, models on real tables."""

import random

from pyspark.sql import functions as F

from loopsense import jobs
from loopsense.operators import sites
from loopsense.sources import tables


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = {r.sensor_id: r for r in jobs.approx_velocity_quantiles(spark, sf001).collect()}
    values = {}
    for r in tables.read_readings(spark, sf001).where("velocity is not null and not isnan(velocity)").select("sensor_id", "velocity").collect():
        values.setdefault(r.sensor_id, []).append(r.velocity)
    assert set(got) == set(values)
    for sensor, vs in values.items():
        n = len(vs)
        assert got[sensor].n == n
        for q, v in ((0.5, got[sensor].p50), (0.9, got[sensor].p90)):
            assert sum(x < v for x in vs) <= (q + 0.01) * n
            assert sum(x <= v for x in vs) >= (q - 0.01) * n


def test_free_flow_speed_within_rank_error(spark, sf001):
    got = {r.sensor_id: r for r in jobs.free_flow_speed_estimate(spark, sf001).collect()}
    values = {}
    for r in tables.read_readings(spark, sf001).where("velocity > 0 and not isnan(velocity)").collect():
        values.setdefault(r.sensor_id, []).append(r.velocity)
    for sensor, vs in values.items():
        n, v = len(vs), got[sensor].v85
        assert got[sensor].n == n
        assert sum(x < v for x in vs) <= 0.86 * n and sum(x <= v for x in vs) >= 0.84 * n


def test_approx_distinct_sensors_per_day_error(spark, sf001):
    exact = {r.day: (r.n, r.rows) for r in tables.read_readings(spark, sf001).where("ts is not null")
             .groupBy(F.to_date("ts").alias("day")).agg(F.countDistinct("sensor_id").alias("n"), F.count("*").alias("rows")).collect()}
    got = {r.day: (r.n_sensors, r.n_rows) for r in jobs.approx_distinct_sensors_per_day(spark, sf001).collect()}
    assert set(got) == set(exact)
    close = 0
    for day, (n, rows) in exact.items():
        est, est_rows = got[day]
        assert est_rows == rows
        assert abs(est - n) <= 0.15 * n
        close += abs(est - n) <= max(0.05 * n, 2)
    assert close >= 0.99 * len(exact)


def components_brute(points, dlat=0.002, dlon=0.003):
    parent = {p[0]: p[0] for p in points}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, (a, la, lo) in enumerate(points):
        for b, lb, lob in points[i + 1:]:
            if abs(la - lb) <= dlat and abs(lo - lob) <= dlon:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    roots = {p: find(p) for p in parent}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {p: (r, sizes[r]) for p, r in roots.items()}


def test_sites_match_brute_force(spark, sf0001):
    sensors = tables.read_sensors(spark, sf0001)
    points = [(r.sensor_id, r.latitude, r.longitude) for r in sensors.collect()]
    got = {r.sensor_id: (r.site_id, r.site_size) for r in sites.sensor_site_groups(sensors).collect()}
    assert got == components_brute(points)


def test_sites_follow_long_chains(spark):
    # A made-up road of 40 detectors, each 0.0015 degrees from the next, plus one far away.
    rows = [(100 + i, 51.0 + 0.0015 * i, 7.0) for i in range(40)] + [(5, 52.0, 8.0)]
    df = spark.createDataFrame(rows, "sensor_id bigint, latitude double, longitude double")
    got = {r.sensor_id: (r.site_id, r.site_size) for r in sites.sensor_site_groups(df).collect()}
    assert got[139] == (100, 40) and got[5] == (5, 1)


def test_profile_clusters_cover_every_sensor(spark, sf001):
    clusters = jobs.sensor_profile_clusters(spark, sf001)
    per_sensor = jobs.jam_share_by_sensor(spark, sf001)
    assert clusters.count() == per_sensor.count()
    assert clusters.select("sensor_id").distinct().count() == clusters.count()


def test_site_jam_shares_add_up(spark, sf0001):
    from loopsense.operators import stats

    examples = jobs._examples(spark, sf0001)
    site_groups = sites.sensor_site_groups(tables.read_sensors(spark, sf0001))
    per_site = stats.jam_share_by_site(examples, site_groups)
    registered = examples.join(site_groups, "sensor_id", "left_semi")
    totals = per_site.agg(F.sum("n_examples"), F.sum("n_jam")).first()
    assert totals[0] == registered.count()
    assert totals[1] == registered.where("label = 0").count()
    assert per_site.where("n_sensors > site_size").count() == 0


def test_sites_with_many_sensors_at_one_position(spark):
    # Made-up registry: 30 detectors reported at one position, two chained neighbours, one loner.
    rows = [(300 + i, 51.5, 7.5) for i in range(30)] + [(10, 51.5015, 7.5), (11, 51.503, 7.502), (12, 40.0, 1.0)]
    df = spark.createDataFrame(rows, "sensor_id bigint, latitude double, longitude double")
    got = {r.sensor_id: (r.site_id, r.site_size) for r in sites.sensor_site_groups(df).collect()}
    assert got[329] == (10, 32) and got[11] == (10, 32) and got[12] == (12, 1)
    assert got == components_brute(rows)


def test_crowded_cells_give_few_links_and_the_same_sites(spark):
    # Made-up registry: crowds of detectors whose distances lie around the bounds, and some without a usable position.
    rng = random.Random(5)
    spots = [(51.0 + 0.0045 * i, 7.0 + 0.006 * j) for i in range(4) for j in range(4)]
    rows = [(i, round(lat + rng.uniform(0, 0.0027), 4), round(lon + rng.uniform(0, 0.0035), 4)) for i, (lat, lon) in enumerate(rng.choices(spots, k=400))]
    df = spark.createDataFrame([*rows, (900, None, 7.0), (901, float("nan"), 7.0), (902, 51.0, float("inf"))], "sensor_id bigint, latitude double, longitude double")
    got = {r.sensor_id: (r.site_id, r.site_size) for r in sites.sensor_site_groups(df).collect()}
    assert [got.pop(i) for i in (900, 901, 902)] == [(900, 1), (901, 1), (902, 1)]
    assert got == components_brute(rows) and len({site for site, _ in got.values()}) > 1
    # 2,000 detectors within the bounds of each other: a link for each, not a pair for each two.
    crowd = [(i, 51.0001 + rng.uniform(0, 0.0018), 7.0 + rng.uniform(0, 0.0018)) for i in range(2000)]
    assert sites.site_links(spark.createDataFrame(crowd, "sensor_id bigint, latitude double, longitude double")).count() < 2100
