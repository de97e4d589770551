"""Structured Streaming jobs: search log ingest, hourly running search totals,
enriched page views and JSON request messages.

Every job reads files as they arrive, keeps its progress in a checkpoint
folder and writes through an exactly-once file sink or idempotent
per-batch writes, so a stop and restart neither loses nor repeats rows.
"""
