"""Readers of landed lines and delimited text, writers of text reports, and catalog tables."""
