"""Structured Streaming jobs: landing, live marts, running checks, roster history."""
