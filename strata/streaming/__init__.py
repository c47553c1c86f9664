"""Structured Streaming runners: replaying tables as file streams, keyed upsert stores merged in
``foreachBatch`` idempotently by batch id, and helpers to run a query to completion."""
