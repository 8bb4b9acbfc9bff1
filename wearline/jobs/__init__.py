"""Runnable jobs: each reads the fleet tables under a folder and returns a DataFrame."""
