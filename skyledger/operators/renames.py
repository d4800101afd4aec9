"""Entity resolution for renamed countries. The name is the key, so each rename splits a country's history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from skyledger.operators.countries import UNKNOWN_NAME
from skyledger.operators.graph import connected_components
from skyledger.operators.keyed import join_aggregate, latest_per_key
from skyledger.runtime.scratch import materialize
from skyledger.schemas import DAY_KEY

SITE_KEY = ("capital_city", "latitude", "longitude")


def renamed_country_groups(
    countries: DataFrame, country_batches: DataFrame
) -> DataFrame:
    """Return each country name with its group's canonical name (the first in sort order) and size.

    Two names are linked if they were ever listed with the same capital at the same coordinates, and
    groups are the connected components of that graph. Each name at a site is linked only to the site's
    first name, which avoids generating all pairs.
    """
    listing_columns = ["country_name", *SITE_KEY]
    listings = (
        countries.select(*listing_columns)
        .union(country_batches.select(*listing_columns))
        .dropna()
        .filter(col("country_name") != UNKNOWN_NAME)
        .distinct()
    )
    min_name_by_site = listings.groupBy(*SITE_KEY).agg(
        F.min("country_name").alias("earlier")
    )
    edges = join_aggregate(listings, min_name_by_site, SITE_KEY).select(
        col("country_name").alias("later"), "earlier"
    )
    members = connected_components(edges).toDF("country_name", "group_name")
    group_sizes = members.groupBy("group_name").agg(
        (count("*") + 1).alias("group_size")
    )
    groups = join_aggregate(members, group_sizes, ["group_name"]).unionByName(
        group_sizes.withColumn("country_name", col("group_name"))
    )
    return (
        listings.select("country_name")
        .distinct()
        .join(groups, "country_name", "left")
        .select(
            "country_name",
            coalesce("group_name", "country_name").alias("group_name"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def apply_canonical_names(
    groups: DataFrame, countries: DataFrame, weather: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replace each country name in both clean tables with its canonical name, merging split histories.

    If this produces duplicate keys, the most recently loaded row is kept.
    """
    name_mapping = materialize(groups.select("country_name", "group_name"))

    def canonicalize(df: DataFrame, key: Sequence[str]) -> DataFrame:
        renamed = df.join(name_mapping, "country_name").withColumns(
            {"own_name": col("country_name"), "country_name": col("group_name")}
        )
        return latest_per_key(
            renamed.drop("group_name"), key, ["loaded_at", "own_name"]
        ).drop("own_name")

    return canonicalize(countries, ["country_name"]), canonicalize(weather, DAY_KEY)
