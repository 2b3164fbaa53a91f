"""Runnable jobs: each builds its relations from the inputs and returns a DataFrame."""
