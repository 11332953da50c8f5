WITH
-- include: _records.sql
SELECT coin_id, snapshot_ts, symbol, name, raw, response_id, record_no, inserted_at FROM staged
