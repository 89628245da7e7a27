"""Long-running Structured Streaming versions of the jobs."""
