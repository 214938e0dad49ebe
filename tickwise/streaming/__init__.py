"""Structured Streaming jobs: the batch operators run continuously over file or Kafka
sources, with checkpointed state and replay-safe sinks."""
