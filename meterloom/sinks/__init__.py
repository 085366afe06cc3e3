"""Data sinks: CSV exports, append-only tables, JSON archives and tables overwritten by period."""
