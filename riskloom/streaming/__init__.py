"""Structured Streaming jobs that incrementally update features and scores as files arrive."""
