"""Sinks: warehouse tables written so that replaying a batch changes nothing,
the quarantine dataset, the offset ledger, partitioned and compacted writes,
and text files."""
