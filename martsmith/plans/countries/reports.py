"""Reports built from country records, where each load repeats every country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from martsmith.functions.decimals import safe_divide
from martsmith.operators.series import day_blocks, build_scd2_history
from martsmith.operators.subtotals import rollup_level, with_grand_total
from martsmith.operators.upsert import get_latest_per_key
from martsmith.plans.countries.records import ATTRIBUTE_COLUMNS
from martsmith.session import materialize
from martsmith.sources.feeds import RECORD_ORDER


def build_change_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per country code and period of unchanged attributes."""
    valid_records = records.filter(col("cca3").isNotNull())
    observations = materialize(
        get_latest_per_key(valid_records, ["cca3", "fetched_at"], RECORD_ORDER),
        "country-observations",
    )
    block = day_blocks(observations, ["cca3"], "fetched_at")
    return build_scd2_history(
        observations, ["cca3"], "fetched_at", block, ATTRIBUTE_COLUMNS
    ).drop("row_count")


def build_population_rollup(records: DataFrame) -> DataFrame:
    """Roll up country count and population by region and subregion, using the latest record per country code."""
    valid_records = records.filter(col("cca3").isNotNull()).select(
        "cca3", "region", "subregion", "population", *RECORD_ORDER
    )
    dimensions = ["region", "subregion"]
    measures = count("*").alias("country_count"), F.sum("population").alias(
        "population"
    )
    totals = (
        get_latest_per_key(valid_records, ["cca3"], RECORD_ORDER)
        .rollup(*dimensions)
        .agg(rollup_level(dimensions), *measures)
    )
    # Each rollup level sums to the world total, and its window partition has at most one row per subregion.
    world_population = F.sum("population").over(Window.partitionBy("level"))
    return (
        with_grand_total(
            totals, ["level", *dimensions], {"level": 0, "country_count": 0}
        )
        .withColumn("world_share", safe_divide(col("population"), world_population))
        .select("level", *dimensions, "country_count", "population", "world_share")
    )
