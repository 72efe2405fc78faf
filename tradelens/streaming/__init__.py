"""Structured Streaming jobs: message-log ingest, landed-trade streams and drop folders."""
