"""Read-only reports on API responses, fetch runs, stored snapshots and metered usage."""
