"""Runnable jobs: each reads the log tables under a base folder and returns a DataFrame."""
