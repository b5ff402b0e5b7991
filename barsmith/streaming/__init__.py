"""Structured Streaming jobs: payload ingest, feature refresh and trade bars."""
