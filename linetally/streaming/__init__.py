"""Incremental versions of the summaries, kept up to date while files keep landing."""
