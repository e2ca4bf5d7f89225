"""tidemill: load database change feeds into warehouse tables with Spark.

A change feed is a stream of JSON envelopes, each naming a source database,
table and operation and carrying the changed rows.  tidemill decodes and parses
the envelopes, explodes them into change rows, routes every row to an action
(append, upsert or quarantine), types rows against declared table specs, keeps
the newest update per key, merges it into the stored table, sets aside what it
cannot apply and keeps a ledger of consumed offsets.  Everything is expressed
with DataFrames, Spark SQL and Structured Streaming, so the same code runs on a
laptop and on a cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
