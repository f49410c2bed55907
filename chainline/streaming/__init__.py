"""Structured Streaming: ingest, normalise and recommend as payloads land."""
