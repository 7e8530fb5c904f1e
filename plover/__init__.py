"""plover: airline-tweet and shopping-basket analytics on Spark.

The package is split by role:

* ``sources``   - table schemas, readers for raw export lines, writers.
* ``functions`` - column expressions (scores, tokens, tags, row numbers).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - complete jobs that read the named tables from a folder.
* ``streaming`` - Structured Streaming versions of the ingest and count jobs.

Every function builds a lazy DataFrame plan; only model fits, writes and a
few small lookups (a header line, partition offsets) run Spark actions.
"""

__version__ = "0.1.0"
