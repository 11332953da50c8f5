"""Market queries over a directory of input tables. Any output tables are written to scratch space."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from martsmith.plans.market import (
    capitalization,
    checks,
    history,
    load,
    performance,
    quotes,
    statistics,
)
from martsmith.plans.market.records import VALUE_COLUMNS, parse_feed_records
from martsmith.plans.market.tables import (
    RATE_COLUMNS,
    MarketTables,
    SnapshotRange,
    to_imported_fact_rows,
    between,
    summarize_by_day,
    import_rates,
    get_latest_snapshot_ts,
)
from martsmith.session import (
    create_empty_df,
    configure_session,
    create_scratch_dir,
    run_concurrently,
)
from martsmith.sources.inputs import read_input
from martsmith.sources.views import create_scratch_database

# Fixed for reproducible results. Scheduled loads pass the current time instead.
RUN_TIME = datetime(2025, 7, 8, tzinfo=UTC)


def _read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "coin_rates")


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(configure_session(spark), data_dir, "market_responses")


def _create_scratch_tables(spark: SparkSession) -> MarketTables:
    return MarketTables.at(spark, create_scratch_dir(spark, "market"))


def _stage_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = _create_scratch_tables(spark).staging.create_if_missing()
    load.stage_records(parse_feed_records(_read_responses(spark, data_dir)), staging)
    return staging.read()


def _create_tables_with_rates(spark: SparkSession, data_dir: str) -> MarketTables:
    tables = _create_scratch_tables(spark)
    import_rates(tables.fact, _read_rates(spark, data_dir))
    return tables


def _create_staged_only_tables(spark: SparkSession, data_dir: str) -> MarketTables:
    tables = _create_scratch_tables(spark)
    load_fact = partial(import_rates, tables.fact, _read_rates(spark, data_dir))
    load_staging = partial(
        load.stage_records,
        parse_feed_records(_read_responses(spark, data_dir)),
        tables.staging,
    )
    run_concurrently(spark, [load_fact, load_staging])
    return tables


def market_rates_etl(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stage, validate and upsert the landed responses, and return the updated rate fact table.

    Runs on a copy of ``coin_rates``, which has one row per coin and minute. Failed or malformed
    responses are skipped entirely. The latest valid record for a key overwrites its values, while
    ``source`` and ``inserted_at`` keep their original values. Invalid records are quarantined and never
    overwrite existing rows.
    """
    tables = _create_tables_with_rates(spark, data_dir)
    load.load_market(_read_responses(spark, data_dir), tables, run_time)
    return tables.fact.read().select(*RATE_COLUMNS)


def market_staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw staging table, with the latest full record per coin and minute, valid or not.

    The raw JSON is retained so the fact table can be repaired or extended without the feed.
    ``response_id`` and ``record_no`` provide lineage, and ``inserted_at`` is when the key was first fetched.
    """
    return _stage_responses(spark, data_dir).drop("fetched_at", "snapshot_date")


def market_record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined records with the validation rule each one failed.

    The price must be present, numeric, positive and below 10^12, and id, symbol and name must not be
    empty. Only the first failed rule is reported. If a response lists a coin twice, only the later record
    is considered.
    """
    quarantine = _create_scratch_tables(spark).quarantine
    load.quarantine_records(
        parse_feed_records(_read_responses(spark, data_dir)), quarantine
    )
    return quarantine.read().drop("snapshot_date")


def market_snapshot_replay(
    spark: SparkSession,
    data_dir: str,
    snapshot: datetime | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Replay one snapshot from staging and return its fact rows. Defaults to the latest fact snapshot.

    This repairs a single minute without affecting the others. Coins with no valid staged record keep their
    existing rows.
    """
    tables = _create_staged_only_tables(spark, data_dir)
    snapshot_ts = (
        lit(snapshot)
        if snapshot
        else get_latest_snapshot_ts(_read_rates(spark, data_dir))
    )
    load.replay_snapshot(tables, snapshot_ts, run_time)
    return between(tables.fact.read(), snapshot_ts, snapshot_ts).select(
        *VALUE_COLUMNS, "source"
    )


def market_fact_catch_up(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill the fact table from staging after an interrupted load, and return the inserted rows.

    Inserts only valid staged records whose coin and minute are not yet loaded. Existing rows are unchanged.
    """
    return load.backfill_missing_rates(
        _create_staged_only_tables(spark, data_dir), run_time
    ).select(*VALUE_COLUMNS)


def market_fact_date_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rate fact table partitioned by day and sorted by time, and summarize each partition.

    Returns one row per UTC day, read back from the written table. ``late_rows`` counts rows inserted more
    than an hour after their snapshot.
    """
    return summarize_by_day(_create_tables_with_rates(spark, data_dir).fact.read())


def market_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the rate fact table against its primary key, required columns and load validation rules.

    File storage does not enforce constraints itself. Returns one row per check, including passing checks.
    """
    return checks.build_constraint_report(_read_rates(spark, data_dir))


def market_staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging with the fact table to find missing or mismatched records, before any repair.

    Returns one row per UTC day and ``outcome``: 'invalid', 'missing', 'different' or 'equal'.
    """
    return checks.reconcile_staging_with_fact(
        _stage_responses(spark, data_dir), _read_rates(spark, data_dir)
    )


def market_stats_24h(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Return the serving view of 24-hour statistics as of ``now``, which defaults to the latest snapshot.

    Has one row per coin with a snapshot at or after ``now`` minus 24 hours. Symbol, name and current price
    come from its latest row. The deviation is a percentage of the exact average, or null if that is 0.
    """
    rates = _read_rates(spark, data_dir)
    return statistics.publish_stats_24h(
        rates, lit(now) if now else get_latest_snapshot_ts(rates)
    )


def market_view_serving(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    first_load_age: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Query the 24-hour statistics and fact views by name from another session after each of two loads.

    The views are created once, before the first load, as of ``now`` (default: the latest snapshot). Load 1
    upserts the rates inserted more than ``first_load_age`` before ``now``, and load 2 upserts all rates.
    """
    rates = to_imported_fact_rows(_read_rates(spark, data_dir))
    now = now or rates.agg(F.max("snapshot_ts")).toArrow()[0][0].as_py() or RUN_TIME
    fact = _create_scratch_tables(spark).fact.create_if_missing()
    fact_view, stats_view = statistics.publish_rate_views(
        fact, create_scratch_database(spark), now
    )

    reader_session, results = spark.newSession(), []
    for load_no, batch in enumerate(
        [rates.filter(col("inserted_at") < now - first_load_age), rates], start=1
    ):
        load.upsert_rates(batch, fact, SnapshotRange.of(batch))
        # Each query is pinned to the table version it was created on, so evaluation can be deferred.
        row_counts = (
            reader_session.table(fact_view)
            .groupBy("coin_id")
            .agg(count("*").alias("fact_rows"))
        )
        stats = reader_session.table(stats_view).drop(
            "symbol", "name", "deviation_pct_from_avg_24h"
        )
        results.append(
            stats.join(row_counts, "coin_id").select(lit(load_no).alias("load_no"), "*")
        )
    return reduce(DataFrame.union, results, create_empty_df(spark, results[0].schema))


def market_cross_rates(
    spark: SparkSession, data_dir: str, quote_coin: str | None = None
) -> DataFrame:
    """Compute point-in-time cross rates against ``quote_coin``, by default the largest coin by market cap.

    Uses the quote coin's latest positive price at or before each snapshot, regardless of age. If there is
    none, the quote and ``cross_rate`` are null. Later prices are never used.
    """
    rates = _read_rates(spark, data_dir)
    return quotes.compute_cross_rates(
        rates, quotes.get_largest_coin(rates) if quote_coin is None else quote_coin
    )


def market_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each coin, along with its staleness.

    Delisted coins are included. Staleness is in whole minutes behind the latest snapshot of any coin.
    """
    return statistics.get_latest_rates(_read_rates(spark, data_dir))


def market_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price with its coin's average, minimum, maximum and current price.

    The statistics cover the coin's full history, including later rows, so they are the same on all its rows.
    """
    return statistics.with_history_stats(_read_rates(spark, data_dir))


def market_rolling_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour statistics at every snapshot.

    Returns one row per rate, aggregating the coin's trailing 24 hours with both bounds inclusive. This
    reproduces what the serving view would have shown at each snapshot.
    """
    return statistics.compute_rolling_stats_24h(_read_rates(spark, data_dir))


def market_smoothed_price(
    spark: SparkSession, data_dir: str, half_life: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Compute an exponentially smoothed price at every snapshot, accounting for irregular polling.

    Weights decay by elapsed time rather than row count, halving every ``half_life``, so a burst
    of polls is weighted only by the time it spans.
    """
    return statistics.compute_smoothed_prices(_read_rates(spark, data_dir), half_life)


def market_top_coins(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` coins by market cap at every snapshot.

    Coins are ranked within each snapshot. Null market caps sort last, and ties are broken by id.
    """
    return capitalization.get_top_coins(_read_rates(spark, data_dir), n)


def market_cap_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily market share and the market's concentration.

    Uses each coin's last positive market cap of the UTC day. ``cumulative_share`` is the running total
    of shares in descending order of market cap.
    """
    return capitalization.compute_market_cap_shares(_read_rates(spark, data_dir))


def market_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly open, high, low and close (OHLC) candles for charts.

    Returns one row per coin and UTC hour that has a snapshot, with the last volume reported in that hour.
    """
    return history.build_hourly_candles(_read_rates(spark, data_dir))


def market_hourly_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample snapshots to an hourly grid, forward-filling each price for up to a day.

    A common grid lets coins be compared and charted. Prices are not interpolated, so hours without a recent
    enough price are omitted. ``is_carried`` flags prices observed before their hour.
    """
    return history.forward_fill_hourly_prices(_read_rates(spark, data_dir))


def market_polling_gaps(
    spark: SparkSession, data_dir: str, limit: timedelta = timedelta(hours=4)
) -> DataFrame:
    """Find gaps in each coin's time series, including coins that have stopped reporting.

    Returns one row per gap longer than ``limit``. An ongoing gap has a null ``gap_end`` and is
    measured up to the latest snapshot of any coin.
    """
    return history.find_polling_gaps(_read_rates(spark, data_dir), limit)


def market_price_spikes(
    spark: SparkSession, data_dir: str, threshold_pct: Decimal = Decimal(25)
) -> DataFrame:
    """Detect outlier prices that pass validation but deviate sharply from neighbouring ticks.

    Each price is compared with the median of a centred five-row window, so a sustained level shift is
    not flagged. The first two and last two rows of each coin are not evaluated.
    """
    return history.detect_price_spikes(_read_rates(spark, data_dir), threshold_pct)


def market_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each coin's symbol and name.

    A version is valid from ``valid_from`` until the next begins, and the current one has a null ``valid_to``.
    Reverting to a previous name creates a new version.
    """
    return history.build_name_history(_read_rates(spark, data_dir))


def market_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily return, realized volatility and rank by return.

    Days are in UTC and prices of 0 are ignored. A return requires a close on the previous day, and coins
    with equal returns share a rank.
    """
    return performance.compute_daily_performance(_read_rates(spark, data_dir))


def market_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's maximum drawdown and the time its price recovered.

    Prices of 0 are ignored, and ties are broken by the earliest trough. ``recovered_ts`` is null until
    the price recovers to the peak.
    """
    return performance.compute_max_drawdowns(_read_rates(spark, data_dir))


def market_return_correlations(
    spark: SparkSession, data_dir: str, leaders: int = 10, min_hours: int = 6
) -> DataFrame:
    """Correlate each coin's hourly returns with those of each market leader.

    Leaders are the top coins by all-time peak market cap. A pair needs at least ``min_hours`` overlapping
    hourly returns, and its correlation is null if either series is constant.
    """
    return performance.compute_return_correlations(
        _read_rates(spark, data_dir), leaders, min_hours
    )
