"""Structured Streaming: live event decoding, alerts, counters and ingestion."""
