"""Structured Streaming jobs that keep the charge tables current as files arrive."""
