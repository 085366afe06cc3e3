"""Batch jobs that fetch, load, repair and publish data."""
