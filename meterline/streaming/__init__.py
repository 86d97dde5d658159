"""The trip loads as Structured Streaming file streams with checkpointed,
idempotent micro-batch writes."""
