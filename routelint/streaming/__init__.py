"""Incremental checks and aggregations over append-only tables, using Structured Streaming.

Edits can be days late and duplicates can arrive at any time, so no stream sets a watermark: state
is kept on disk for every key. Each micro-batch is committed under its batch ID, so replaying a
batch after a restart is idempotent.
"""
