"""Structured Streaming jobs: KPIs, demand and file ingest maintained as data arrives."""
