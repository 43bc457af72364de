"""Structured Streaming versions of the jobs, with checkpointed, exactly-once outputs."""
