"""Structured Streaming jobs that keep mining tables current as files arrive."""
