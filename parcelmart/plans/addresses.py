"""One spelling per city and a five-character zip prefix for every customer and seller."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import plain_text

ZIP_LENGTH = 5


def _zip(c: str) -> Column:
    """Extracts lose leading zeros; a longer value stays whole."""
    return F.lpad(F.trim(c), F.greatest(F.length(F.trim(c)), F.lit(ZIP_LENGTH)), F.lit("0"))


def _most_frequent(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, value) with the value of most places per key, the smallest on a tie; blank values never win."""
    sums = counts.where(F.col(value) != "").groupBy(*keys, value).agg(F.sum("places").alias("places"))
    return sums.groupBy(*keys).agg(F.min(F.struct(-F.col("places"), value))[value].alias(value))


def standard_addresses(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """City, state and zip prefix of each customer and seller, spelled alike wherever they mean the same place.

    City and state are those that most places of the zip prefix have in ``geolocation``; where it has none, the
    row's own. A city is spelled as in most of ``geolocation``, whatever case or accents the row itself has.
    Blank names give NULL. ``known_zip`` tells whether ``geolocation`` has the prefix at all.

    Places are counted per prefix and spelling once, so everything after that works on a table of prefixes.
    """
    spelling = F.lower(F.trim("geolocation_city"))
    counts = geolocation.distinct().groupBy(
        _zip("geolocation_zip_code_prefix").alias("zip_code_prefix"), spelling.alias("spelling"), plain_text(spelling).alias("name"),
        F.upper(F.trim("geolocation_state")).alias("place_state")).agg(F.count(F.lit(1)).alias("places"))
    places = (counts.select("zip_code_prefix").distinct().withColumn("known", F.lit(True))
              .join(_most_frequent(counts, ["zip_code_prefix"], "name"), "zip_code_prefix", "left")
              .join(_most_frequent(counts, ["zip_code_prefix"], "place_state"), "zip_code_prefix", "left"))
    people = [df.select(F.lit(source).alias("source"), F.col(f"{source}_id").alias("id"), _zip(f"{source}_zip_code_prefix").alias("zip_code_prefix"),
                        F.nullif(F.lower(F.trim(f"{source}_city")), F.lit("")).alias("own_city"),
                        F.nullif(F.upper(F.trim(f"{source}_state")), F.lit("")).alias("own_state"))
              for source, df in (("customer", customers), ("seller", sellers))]
    found = people[0].unionByName(people[1]).join(places, "zip_code_prefix", "left").withColumn("name", F.coalesce("name", plain_text("own_city")))
    return found.join(_most_frequent(counts, ["name"], "spelling"), "name", "left").select(
        "source", "id", "zip_code_prefix", F.coalesce("spelling", "own_city").alias("city"),
        F.coalesce("place_state", "own_state").alias("state"), F.coalesce("known", F.lit(False)).alias("known_zip"))
