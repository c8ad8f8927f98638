"""Structured Streaming jobs that incrementally update tables as reports, rescans and manifests arrive."""
