"""Structured Streaming jobs that incrementally update aggregate tables as raw trip files arrive."""
