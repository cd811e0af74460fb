"""Structured Streaming sources (table folders or Kafka) and the streaming jobs."""
