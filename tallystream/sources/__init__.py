"""Readers for the tables, archived topics and sentence streams."""
