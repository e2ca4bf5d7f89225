"""Structured Streaming: the ingest loop that loads tables after every
micro-batch, its runners (drain, periodic trigger), staging of change rows
as text, and exactly-once loading of staged files."""
