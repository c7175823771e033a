"""Structured Streaming jobs that incrementally update published tables as files arrive in an input directory."""
