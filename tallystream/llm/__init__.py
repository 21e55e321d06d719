"""Operators for preparing training text: filtering, de-duplication, tokenizing and scoring."""
