"""Standardize location names: map remote-work locations to one label and postcodes to their city."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postings_mart.functions.basics import nested_literal, first_matching_label
from postings_mart.functions.patterns import has_substring
from postings_mart.functions.text import stripped
from postings_mart.operators.lookup import lookup_join, collect_if_small

# Keywords that identify a remote location, and the standard name assigned to it.
REMOTE_WORDS = ("REMOTE", "WORK FROM HOME", "WFH", "HYBRID", "FLEXIBLE")
REMOTE_NAME = "Remote/Flexible"

SHORTEST_POSTCODE, LONGEST_POSTCODE = 5, 8
MAX_INLINE_AREAS = 1000


def _with_city(rows: DataFrame, areas: DataFrame, row_id: Sequence[str]) -> DataFrame:
    """Add `city` using a longest-prefix match of `postcode` against `areas`."""
    postcode = F.col("postcode")
    collected_areas = collect_if_small(
        areas.select("area_prefix", "city"), MAX_INLINE_AREAS
    )
    if collected_areas is not None:
        city_lookup = nested_literal(dict(collected_areas), "map<string,string>")
        prefix_lengths = sorted(
            {len(prefix) for prefix, _ in collected_areas}, reverse=True
        )
        candidates = (
            F.try_element_at(city_lookup, postcode.substr(1, length))
            for length in prefix_lengths
        )
        return rows.withColumn(
            "city", F.coalesce(*candidates, F.lit(None).cast("string"))
        )

    prefixes = F.array_distinct(
        F.array(*(postcode.substr(1, n) for n in range(LONGEST_POSTCODE + 1)))
    )
    city_lookup = (
        rows.select(postcode)
        .distinct()
        .withColumn("area_prefix", F.explode(prefixes))
        .join(areas, "area_prefix")
        .groupBy(postcode)
        .agg(F.max_by("city", F.length("area_prefix")).alias("city"))
    )
    return lookup_join(rows, city_lookup, ["postcode"], spread_by=row_id)


def with_standard_location(
    rows: DataFrame, location: Column, areas: DataFrame, row_id: Sequence[str]
) -> DataFrame:
    """Add `standard_name` and the `rule` that produced it: 'missing', 'remote', 'postcode' or 'unchanged'."""
    location_name = stripped(location)
    location_upper = F.col("capitals")
    city = F.col("city")
    could_be_postcode = (
        F.length(location_upper).between(SHORTEST_POSTCODE, LONGEST_POSTCODE)
        & location_upper.rlike(r"\p{Nd}")
        & location_upper.rlike(r"\p{L}")
    )
    with_postcode = rows.withColumn("capitals", F.upper(location_name)).withColumn(
        "postcode", F.when(could_be_postcode, location_upper)
    )
    is_remote = has_substring(location_upper, REMOTE_WORDS)
    rules = {
        "missing": location.isNull(),
        "remote": is_remote,
        "postcode": city.isNotNull(),
    }
    output_columns = {
        "standard_name": F.coalesce(
            F.when(is_remote, REMOTE_NAME), city, location_name
        ),
        "rule": first_matching_label(rules, "unchanged"),
    }
    return (
        _with_city(with_postcode, areas, row_id)
        .withColumns(output_columns)
        .drop("capitals", "postcode", "city")
    )
