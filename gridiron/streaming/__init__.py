"""Continuous ingestion of landed box-score payloads with Structured Streaming."""
