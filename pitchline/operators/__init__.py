"""Reusable DataFrame operators: cleaning, reshaping, selection, as-of joins."""
