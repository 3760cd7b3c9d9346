"""lakeline: batch and streaming ETL and analytics on Spark DataFrames.

The package turns landed text (delimited files, JSON Lines, web access logs,
post and message feeds) into typed tables and computes windowed analytics
such as top URLs and trending hashtags.  Every transform is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code runs over a bounded table and over a checkpointed stream.

Layout:

* ``lakeline.functions`` -- column expressions (parsers, decoders, predicates).
* ``lakeline.sources``   -- readers for files, tables, JDBC, message logs, streams.
* ``lakeline.sinks``     -- writers for files, catalog tables and external stores.
* ``lakeline.operators`` -- relational, nested, ranking and time-window operators.
* ``lakeline.streaming`` -- running streams with checkpoints and idempotent batches.
* ``lakeline.plans``     -- the named end-to-end jobs, one module per feed.
* ``lakeline.tables``    -- reading the input tables, batch or as streams.
* ``lakeline.session``   -- settings and the shared work folder.
* ``lakeline.cli``       -- ``python -m lakeline <job> <tables> <output>``.
"""

__version__ = "0.1.0"
