"""logweave: web access-log analytics, kinship self-joins and word counts on Apache Spark.

The package is a set of ``DataFrame -> DataFrame`` functions with I/O at the edges:

* ``functions``  column expressions (log-line fields, time shift, page test, tokenizers, row keys)
* ``sources``    scans of line tables and text files, catalog tables, exports
* ``operators``  the analytical steps (parsing, features, clustering, joins, counts, upserts)
* ``plans``      end-to-end jobs that read a folder of tables and write their results
* ``streaming``  Structured Streaming versions of the log jobs, one micro-batch per landed file
"""

__version__ = "0.1.0"
