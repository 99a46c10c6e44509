SELECT *, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS ingestion_ts FROM order_feed
