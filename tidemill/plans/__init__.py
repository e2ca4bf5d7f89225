"""Ready-made jobs over a folder of tables.

Every job is a function ``(spark, folder) -> DataFrame`` that reads the change
feed and its neighbour tables from ``folder`` and returns its result; jobs that
write (tables, quarantine, ledger, staging) write under the session's shared
checkpoint folder and return what they wrote, read back.
"""
