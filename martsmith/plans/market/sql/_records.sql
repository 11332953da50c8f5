-- include: ../../feeds/sql/_responses.sql
, texts AS (
    SELECT response_id, record_no, fetched_at, date_trunc('minute', fetched_at) AS snapshot_ts, required AS coin_id,
           element ->> 'symbol' AS symbol, element ->> 'name' AS name, element::varchar AS raw,
           element ->> 'current_price' AS price_text,
           [CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN trim(text) END
            FOR text IN json_extract_string(element, ['current_price', 'market_cap', 'total_volume', 'high_24h',
                                                      'low_24h', 'price_change_24h', 'price_change_percentage_24h'])
           ] AS numbers
    FROM loaded
    WHERE feed = 'market'
),
records AS (
    SELECT *, try_cast(numbers[1] AS decimal(20, 8)) AS price, try_cast(numbers[2] AS decimal(28, 2)) AS market_cap,
           try_cast(numbers[3] AS decimal(28, 2)) AS total_volume, try_cast(numbers[4] AS decimal(20, 8)) AS high_24h,
           try_cast(numbers[5] AS decimal(20, 8)) AS low_24h,
           try_cast(numbers[6] AS decimal(20, 8)) AS price_change_24h,
           try_cast(numbers[7] AS decimal(10, 4)) AS price_change_pct_24h,
           CASE WHEN price_text IS NULL THEN 'price_missing'
                WHEN numbers[1] IS NULL THEN 'price_not_numeric'
                WHEN numbers[1]::double <= 0 THEN 'price_not_positive'
                WHEN price IS NULL THEN 'price_overflow'
                WHEN coin_id = '' THEN 'empty_id'
                WHEN coalesce(symbol, '') = '' THEN 'empty_symbol'
                WHEN coalesce(name, '') = '' THEN 'empty_name' END AS reject_reason
    FROM texts
),
judged AS (SELECT * FROM records QUALIFY record_no = max(record_no) OVER (PARTITION BY response_id, coin_id)),
newest_valid AS (
    SELECT coin_id, snapshot_ts, lower(symbol) AS symbol, name, price, market_cap, total_volume, high_24h, low_24h,
           price_change_24h, price_change_pct_24h, response_id
    FROM judged
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_ts ORDER BY fetched_at DESC, response_id DESC) = 1
),
staged AS (
    SELECT *, min(fetched_at) OVER (PARTITION BY coin_id, snapshot_ts) AS inserted_at
    FROM records
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, snapshot_ts ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1
),
staged_valid AS (
    SELECT coin_id, snapshot_ts, lower(symbol) AS symbol, name, price, market_cap, total_volume, high_24h, low_24h,
           price_change_24h, price_change_pct_24h
    FROM staged
    WHERE reject_reason IS NULL
)
