"""Feed monitoring: response audits, daily health metrics and schema drift profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    lit,
    posexplode_outer,
    transform,
    when,
)

from martsmith.functions.times import utc_date
from martsmith.operators.joins import join_dimension
from martsmith.operators.skew import ensure_parallelism
from martsmith.session import materialize
from martsmith.sources import feeds


def audit_responses(responses: DataFrame, required_path: str) -> DataFrame:
    """Return one row per response with its delivery count, validation outcome and record count."""
    succeeded = col("http_status").eqNullSafe(feeds.HTTP_OK)
    has_missing_value = exists(
        "elements", lambda element: feeds.extract_text(element, required_path).isNull()
    )
    outcome = (
        when(~succeeded, "request_failed")
        .when(~col("is_json"), "not_json")
        .when(col("elements").isNull(), "not_a_list")
        .when(array_size("elements") == 0, "empty")
        .when(has_missing_value, "bad_record")
        .otherwise("ok")
    )
    return (
        feeds.with_elements(
            ensure_parallelism(responses).withColumn(
                "body", when(succeeded, col("body"))
            )
        )
        .groupBy(
            "response_id",
            "fetched_at",
            outcome.alias("outcome"),
            array_size("elements").alias("records"),
        )
        .agg(count("*").alias("copies"))
        .select("response_id", "fetched_at", "copies", "outcome", "records")
    )


def summarize_daily_health(audited: DataFrame) -> DataFrame:
    """Aggregate audit results by ``feed`` and UTC day, including the time of the last valid response."""
    outcome = col("outcome")
    is_ok = outcome == "ok"
    return audited.groupBy("feed", utc_date(col("fetched_at")).alias("fetch_date")).agg(
        count("*").alias("responses"),
        count_if(outcome == "request_failed").alias("failed_requests"),
        count_if(outcome.isin("not_json", "not_a_list", "bad_record")).alias(
            "malformed"
        ),
        count_if(outcome == "empty").alias("empty"),
        (count_if(is_ok) / count("*")).alias("ok_share"),
        F.sum(col("copies") - 1).alias("redeliveries"),
        F.sum(when(is_ok, col("records")).otherwise(0)).alias("records"),
        F.max(when(is_ok, col("fetched_at"))).alias("last_ok_at"),
    )


def count_fields(responses: DataFrame) -> DataFrame:
    """Count records by UTC day, top-level field and JSON type."""
    objects = array_compact(
        transform("elements", lambda element: element.try_cast("map<string,variant>"))
    )
    fields = (
        feeds.with_elements(
            ensure_parallelism(
                feeds.deduplicate_responses(
                    feeds.filter_successful_responses(responses)
                )
            )
        )
        .select(
            utc_date(col("fetched_at")).alias("fetch_date"),
            explode(objects).alias("record"),
        )
        .select(
            "fetch_date", posexplode_outer("record").alias("place", "field", "value")
        )
    )
    # Every record, even an empty one, has exactly one first entry, so counting these gives the record count.
    is_first = coalesce("place", lit(0)) == 0
    grouped = fields.groupBy(
        "fetch_date", "field", feeds.json_type(col("value")).alias("json_type")
    )
    return grouped.agg(count("*").alias("records"), count_if(is_first).alias("firsts"))


def profile_fields(responses: DataFrame) -> DataFrame:
    """Return the field counts, each with its share of that day's records."""
    counts = materialize(count_fields(responses), "fields")
    day_totals = counts.groupBy("fetch_date").agg(F.sum("firsts").alias("day_records"))
    return join_dimension(
        counts.filter(col("field").isNotNull()), day_totals, "fetch_date"
    ).select(
        "fetch_date",
        "field",
        "json_type",
        "records",
        (col("records") / col("day_records")).alias("share"),
    )
