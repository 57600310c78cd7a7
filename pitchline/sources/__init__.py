"""Reading raw tables, writing and reading curated stores, CSV exchange."""
