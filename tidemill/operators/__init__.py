"""DataFrame-to-DataFrame operators of the loader: exploding envelopes into
change rows, dispatching them, keeping the newest change per key, merging into
stored tables, the offset ledger and feed diagnostics."""
