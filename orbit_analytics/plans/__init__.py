"""End-to-end jobs over a store of landed tables, and plan helpers."""
