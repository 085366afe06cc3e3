"""Incremental loads on Structured Streaming.

Each function starts a checkpointed query whose output is independent of micro-batch boundaries and
restarts. No query sets a watermark: usage is billed however late it arrives, so late data must
never be dropped.
"""
