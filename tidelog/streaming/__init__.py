"""Structured Streaming jobs and the idempotent sinks they write to."""
