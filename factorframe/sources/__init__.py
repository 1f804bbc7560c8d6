"""Readers: the typed ratings table, raw rating text and saved factor files."""
