"""Readers and writers: date-range and sharded scans, JDBC, text dumps, stored report
payloads, partition-safe sinks, the order-line ingest and the product upsert."""
