"""Staff hours and wages computed from the deduplicated rota.

Hours and wages are summed as integer seconds and exact decimals, and divided only after aggregation.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    greatest,
    lit,
    weekday,
)

from martsmith.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    wall_clock_date,
    date_to_epoch_seconds,
    seconds_of_day,
    shift_seconds,
    wall_clock_from_epoch_seconds,
    week_of,
)
from martsmith.operators.intervals import split_into_periods, find_overlapping_pairs
from martsmith.operators.joins import join_dimension

FULL_TIME_HOURS = 40


class WorkforceTables(NamedTuple):
    """The staff and shift dimension tables."""

    staff: DataFrame
    shifts: DataFrame

    def with_shift(
        self, df: DataFrame, overnight: bool = True, base: DataFrame | None = None
    ) -> DataFrame:
        """Add each row's shift times, ``start_second`` (since midnight) and duration in ``seconds``."""
        start = col("start_time")
        end = col("end_time")
        time_columns = {
            "start_second": seconds_of_day(start),
            "seconds": shift_seconds(start, end, overnight),
        }
        return join_dimension(
            df,
            self.shifts.drop("day_of_week").withColumns(time_columns),
            "shift_id",
            base=base,
        )

    def with_rate(
        self, df: DataFrame, *extra_columns: str, base: DataFrame | None = None
    ) -> DataFrame:
        """Join the staff table on ``staff_id`` to add ``hourly_rate`` and any ``extra_columns``."""
        return join_dimension(
            df,
            self.staff.select("staff_id", "hourly_rate", *extra_columns),
            "staff_id",
            base=base,
        )


def deduplicate_rota(rota: DataFrame) -> DataFrame:
    """Return the distinct rota entries."""
    return rota.select("row_id", "rota_date", "shift_id", "staff_id").distinct()


def seconds_to_hours(seconds: Column) -> Column:
    """Convert seconds to hours, or seconds multiplied by an hourly rate to a wage."""
    return seconds.cast("double") / SECONDS_PER_HOUR


def cost_report(
    rota: DataFrame, workforce: WorkforceTables, overnight: bool = True
) -> DataFrame:
    """Compute hours and wages per rota entry. Shifts past midnight give negative values if ``overnight`` is false."""
    entries = workforce.with_rate(
        deduplicate_rota(rota), "first_name", "last_name", base=rota
    )
    return workforce.with_shift(entries, overnight, base=rota).select(
        "row_id",
        "rota_date",
        "first_name",
        "last_name",
        "hourly_rate",
        "start_time",
        "end_time",
        seconds_to_hours(col("seconds")).alias("hours_in_shift"),
        seconds_to_hours(col("seconds") * col("hourly_rate")).alias("staff_cost"),
    )


def compute_daily_totals(
    distinct_entries: DataFrame, workforce: WorkforceTables
) -> DataFrame:
    """Aggregate the entry count, seconds, seconds times rate and uncosted entry count by ``work_date``.

    All four measures are exact, so they can be summed across batches.
    """
    rate_seconds = col("seconds") * col("hourly_rate")
    return (
        workforce.with_shift(workforce.with_rate(distinct_entries))
        .groupBy(wall_clock_date(col("rota_date")).alias("work_date"))
        .agg(
            count("*").alias("entries"),
            F.sum("seconds").alias("seconds"),
            F.sum(rate_seconds).alias("rate_seconds"),
            count_if(rate_seconds.isNull()).alias("uncosted_entries"),
        )
    )


def compute_weekly_hours(rota: DataFrame, workforce: WorkforceTables) -> DataFrame:
    """Aggregate shifts, days, hours and wages by employee and week. A shift belongs to the week it starts in."""
    weekday_bit = call_function(
        "shiftleft", lit(1), weekday(wall_clock_date(col("rota_date")))
    )
    weekly_totals = (
        workforce.with_shift(deduplicate_rota(rota))
        .filter(col("staff_id").isNotNull() & col("seconds").isNotNull())
        .groupBy("staff_id", week_of(col("rota_date")).alias("week_start"))
        .agg(
            count("*").alias("shift_count"),
            bit_count(bit_or(weekday_bit)).cast("long").alias("days_worked"),
            F.sum("seconds").alias("seconds"),
        )
    )
    seconds = col("seconds")
    return weekly_totals.join(workforce.staff, "staff_id", "left").select(
        "staff_id",
        "week_start",
        "shift_count",
        "days_worked",
        seconds_to_hours(seconds).alias("total_hours"),
        seconds_to_hours(
            greatest(seconds - FULL_TIME_HOURS * SECONDS_PER_HOUR, lit(0))
        ).alias("hours_over_40"),
        seconds_to_hours(seconds * col("hourly_rate")).alias("staff_cost"),
    )


def find_overlapping_shifts(rota: DataFrame, workforce: WorkforceTables) -> DataFrame:
    """Find pairs of rota entries that assign a known employee to overlapping shifts."""
    entries = deduplicate_rota(
        join_dimension(
            rota, workforce.staff.select("staff_id"), "staff_id", "left_semi"
        )
    )
    intervals = _with_shift_intervals(
        entries.withColumn("day", wall_clock_date(col("rota_date"))), workforce
    )
    pairs = find_overlapping_pairs(
        intervals.select("staff_id", col("row_id").alias("id"), "start", "end"),
        ["staff_id"],
        SECONDS_PER_DAY,
    )
    return pairs.select(
        col("id_a").alias("row_id_a"),
        col("id_b").alias("row_id_b"),
        "staff_id",
        wall_clock_from_epoch_seconds(col("start")).alias("overlap_start"),
        (col("end") - col("start")).alias("overlap_seconds"),
    )


def compute_hourly_staffing(rota: DataFrame, workforce: WorkforceTables) -> DataFrame:
    """Compute staff hours and wages per clock hour, aggregating by shift and day before splitting into hours."""
    shift_totals = (
        workforce.with_rate(deduplicate_rota(rota))
        .groupBy("shift_id", wall_clock_date(col("rota_date")).alias("day"))
        .agg(count("*").alias("people"), F.sum("hourly_rate").alias("hourly_rate"))
    )
    return (
        split_into_periods(
            _with_shift_intervals(shift_totals, workforce), SECONDS_PER_HOUR
        )
        .groupBy(
            wall_clock_from_epoch_seconds(col("period") * SECONDS_PER_HOUR).alias(
                "hour_start"
            )
        )
        .agg(
            seconds_to_hours(F.sum(col("covered") * col("people"))).alias(
                "staff_hours"
            ),
            seconds_to_hours(F.sum(col("covered") * col("hourly_rate"))).alias(
                "staff_cost"
            ),
        )
    )


def _with_shift_intervals(
    shift_days: DataFrame, workforce: WorkforceTables
) -> DataFrame:
    start = date_to_epoch_seconds(col("day")) + col("start_second")
    return workforce.with_shift(shift_days).withColumns(
        {"start": start, "end": start + col("seconds")}
    )
