"""Keyed state that stays exact when batches are replayed."""
