"""The feed ingest rules run as Structured Streaming jobs."""
