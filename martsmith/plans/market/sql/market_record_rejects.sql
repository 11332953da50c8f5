WITH
-- include: _records.sql
SELECT response_id, record_no, coin_id, snapshot_ts, reject_reason, raw FROM judged WHERE reject_reason IS NOT NULL
