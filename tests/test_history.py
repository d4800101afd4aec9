import random

from skyledger.operators.history import country_history
from skyledger.operators.renames import renamed_country_groups
from skyledger.operators.revisions import weather_revisions
from skyledger.plans.lineage_sql import WEATHER_REVISIONS
from skyledger.sources.inputs import read_table
from tests.compare import assert_matches_sql, collect_sorted
from tests.rows import NAN, at, country, make_staged_row


def test_reverting_to_earlier_values_creates_new_version(frame):
    populations = [
        (0, 1),
        (10, 1),
        (7200, 9),
        (7200, 1),
        (7300, 2),
        (20000, 2),
        (30000, 1),
    ]
    rows = [
        make_staged_row(country("Arden", population=population), i, second)
        for i, (second, population) in enumerate(populations)
    ]
    history_df = country_history(frame("country_batches", rows))
    assert collect_sorted(
        history_df, "version", "population", "valid_from", "valid_to"
    ) == [
        (1, 1, at(0), at(7300)),
        (2, 2, at(7300), at(30000)),
        (3, 1, at(30000), None),
    ]


def test_splitting_skewed_keys_preserves_revisions(spark, awkward_dir):
    revisions_df = weather_revisions(
        read_table(spark, awkward_dir, "weather_batches"), busy_rows=50
    )
    assert_matches_sql(revisions_df, awkward_dir, WEATHER_REVISIONS)


def test_rename_groups_span_long_chains_and_shared_locations(frame):
    chain = [f"Name {number:03d}" for number in range(200)]
    random.Random(2).shuffle(chain)
    rows = [
        country(name, capital_city=f"Site {i + step}")
        for i, name in enumerate(chain)
        for step in (0, 1)
    ]
    rows += [country(f"Crowd {number}", capital_city="Hub") for number in range(100)]
    rows += [country("Unknown", capital_city=city) for city in ("Hub", "Site 0")]
    rows += [
        country("Loner"),
        country("Loner", NAN, capital_city="Hub"),
        country("Moved", 9.0, capital_city="Hub"),
    ]
    batches_df = frame(
        "country_batches", [make_staged_row(row, i) for i, row in enumerate(rows[1:])]
    )
    groups_df = renamed_country_groups(frame("countries", rows[:1]), batches_df)
    assert collect_sorted(groups_df.groupBy("group_name", "group_size").count()) == [
        ("Crowd 0", 100, 100),
        ("Loner", 1, 1),
        ("Moved", 1, 1),
        ("Name 000", 200, 200),
    ]
