"""Composite jobs: loads into history, the daily refresh and replay, table maintenance."""
