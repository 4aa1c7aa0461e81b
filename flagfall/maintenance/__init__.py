"""Incremental maintenance jobs that keep tables up to date without a full rebuild."""
