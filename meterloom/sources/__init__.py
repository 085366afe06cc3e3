"""Data sources: the usage service, stored tables, JSON files and legacy CSV exports."""
