"""Structured Streaming jobs: topic to raw, topic to processed, latest record per customer,
hourly message counts, and landed XML files to raw."""
