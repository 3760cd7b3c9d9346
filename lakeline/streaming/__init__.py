"""Running Structured Streaming queries: checkpoints, triggers, idempotent
per-batch writes and incremental windowed rankings."""
