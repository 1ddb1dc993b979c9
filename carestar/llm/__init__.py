"""Operators for preparing text corpora: search, token counts, de-duplication,
language identification, encoding, formatting, quality rules, mixing and
licence scans.  Each operator works on DataFrames; ``jobs.py`` applies them to
whole tables."""
