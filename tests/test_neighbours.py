"""Compare spatial grid searches with brute force on clusters, duplicate coordinates, the antimeridian and a pole."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import current_date

from skyledger.operators.vicinities import Vicinities
from skyledger.plans import analysis
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    round_half_away_from_zero,
    get_reference_sql,
)
from tests.rows import INF, NAN, country, weather, write_data_dir


@pytest.fixture(scope="module")
def globe_dir(tmp_path_factory):
    rng = random.Random(8)
    points = [(0.0, 0.0)] * 40 + [
        (-0.0, 0.3),
        (95.0, 0.0),
        (NAN, 0.0),
        (0.0, 181.0),
        (-60.0, 60.0),
    ]
    points += [(90.0, lon) for lon in (-180.0, -20.0, 0.0, 45.0, 180.0)]
    points += [(rng.uniform(89, 90), rng.uniform(-180, 180)) for _ in range(30)]
    points += [
        (rng.uniform(20, 21), rng.choice([-1, 1]) * rng.uniform(179.3, 180))
        for _ in range(40)
    ]
    for stddev in (1e-5, 1e-3, 0.1, 1.5):
        points += [(rng.gauss(45, stddev), rng.gauss(9, stddev)) for _ in range(74)]
    points.append(
        (45 + math.degrees(50 / 6371), 9.0)
    )  # Its 50 km search boundary crosses the densest cluster.
    chain = {f"Link {i}": (-30 + 0.4 * i, 100.0) for i in range(5)}
    capitals = {f"Place {rng.random():.8f}": point for point in points} | chain

    def generate_max_temp(name, day_number):
        if name in chain:
            return 10.005 if (name, day_number) == ("Link 0", 1) else None
        normal_temp = round(
            [
                rng.gauss(15, 1),
                rng.gauss(0, 7),
                rng.choice([2.1, 10.1, 10.2]),
                rng.gauss(900, 9),
            ][day_number],
            1,
        )
        return (
            rng.choice([None, NAN, INF, 40.0, -1e300])
            if rng.random() < 0.2
            else normal_temp
        )

    return write_data_dir(
        tmp_path_factory.mktemp("globe"),
        countries=[country(name, *point) for name, point in capitals.items()],
        daily_weather=[
            weather(name, day_number, generate_max_temp(name, day_number))
            for name in capitals
            for day_number in range(4)
        ],
    )


@pytest.mark.parametrize(
    "job", [analysis.nearest_capitals, analysis.neighbour_outliers]
)
def test_grid_search_matches_brute_force(spark, globe_dir, job):
    assert_matches_sql(job(spark, globe_dir), globe_dir, get_reference_sql(job))


def test_dense_cluster_shares_one_vicinity(frame):
    cluster = [country(f"Place {i}", 45 + i / 10_000, 9.0) for i in range(500)]
    capitals_df = Vicinities.of(
        frame("countries", [*cluster, country("Far", 46.0, 9.0)]), 50.0
    ).capitals
    assert sorted(
        row["count"] for row in capitals_df.groupBy("vicinity").count().collect()
    ) == [1, len(cluster)]


def test_join_size_grows_subquadratically_for_wide_cluster(frame):
    def count_joined_rows(size):
        rng = random.Random(size)
        cluster = [
            country(f"Place {i}", rng.uniform(10, 10.9), rng.uniform(20, 20.9))
            for i in range(size)
        ]
        vicinities = Vicinities.of(frame("countries", cluster), 50.0)
        days_df = vicinities.capitals.withColumn("date", current_date())
        return vicinities.summaries(days_df, days_df, F.count("*")).count()

    assert count_joined_rows(4000) < 3 * count_joined_rows(2000) < 2000 * 2000 / 4


def great_circle_km(point1, point2):
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1, *point2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term)))
    )


def impute_brute_force(data_dir):
    connection = connect_duckdb(data_dir)
    points = {
        name: point
        for name, *point in connection.sql(
            "SELECT country_name, latitude, longitude FROM countries"
        ).fetchall()
        if abs(point[0]) <= 90 and abs(point[1]) <= 180
    }
    neighbours = defaultdict(list)
    for name, point in points.items():
        neighbours[name] = [
            other
            for other in points
            if other != name and great_circle_km(point, points[other]) <= 50
        ]
    weather_rows = connection.sql(
        "SELECT country_name, date, temperature_max_c FROM daily_weather"
    ).fetchall()
    known = {
        (name, date): Fraction(str(max_temp))
        for name, date, max_temp in weather_rows
        if max_temp is not None and math.isfinite(max_temp)
    }
    for iteration in count(1):
        imputed = {}
        for name, date, _ in weather_rows:
            values = (
                []
                if (name, date) in known
                else [known[n, date] for n in neighbours[name] if (n, date) in known]
            )
            if values:
                imputed[name, date] = round_half_away_from_zero(
                    sum(values) / len(values)
                )
                yield name, date, imputed[name, date], iteration, len(values)
        if not imputed:
            return
        known |= {key: Fraction(str(estimate)) for key, estimate in imputed.items()}


@pytest.mark.parametrize("folder", ["globe_dir", "sample_dir"])
def test_neighbour_imputation_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = list(impute_brute_force(data_dir))
    assert max(row[3] for row in expected) > 1
    assert_same_rows(analysis.neighbour_fill(spark, data_dir), expected)
