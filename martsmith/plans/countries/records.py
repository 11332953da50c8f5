"""Parse landed country responses into flat records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    forall,
    posexplode,
    schema_of_variant,
    transform,
    when,
)

from martsmith.sources import feeds

NAME_PATH = "$.name.common"
ATTRIBUTE_COLUMNS = ("name", "cca2", "region", "subregion", "population")
COUNTRY_COLUMNS = ("name", "cca2", "cca3", "region", "subregion", "population")

# The fields to extract. Population stays a variant because only JSON integers are accepted as valid.
RECORD_SCHEMA = """struct<
    name: struct<common: string>, cca2: string, cca3: string, region: string, subregion: string, population: variant>"""


def parse_country_records(responses: DataFrame) -> DataFrame:
    """Flatten responses into one row per record, with its position in the feed.

    A response produces rows only if it is an array in which every record has a common name. Duplicate
    responses produce duplicate rows.
    """
    is_valid = forall(
        "countries", lambda country: country["name"]["common"].isNotNull()
    )
    exploded_countries = posexplode(when(is_valid, col("countries"))).alias(
        "place", "country"
    )
    population = col("country.population")
    return (
        feeds.with_elements(feeds.filter_successful_responses(responses))
        .withColumn(
            "countries",
            transform("elements", lambda element: element.try_cast(RECORD_SCHEMA)),
        )
        .select("fetched_at", "response_id", exploded_countries)
        .select(
            "fetched_at",
            "response_id",
            (col("place") + 1).alias("record_no"),
            col("country.name.common").alias("name"),
            "country.cca2",
            "country.cca3",
            "country.region",
            "country.subregion",
            when(
                schema_of_variant(population) == "BIGINT", population.try_cast("bigint")
            ).alias("population"),
        )
    )
