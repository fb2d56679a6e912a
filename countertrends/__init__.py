"""Spark jobs for cumulative counter time series.

The package turns cumulative daily counters (epidemic case panels and
per-area counter feeds) into daily increments, weekly statistics,
least-squares trends, top-k rankings and per-month k-means clusters, and
exports the results as CSV folders, topic messages, documents or
wide-column cells.

Layout:

* ``functions``  column expressions (name normalisation, lenient parsing,
  calendar labels),
* ``sources``    readers and writers for the tables and result folders,
* ``operators``  DataFrame -> DataFrame building blocks,
* ``plans``      the end-to-end reports, one function per report,
* ``streaming``  Structured Streaming versions of the feed jobs and the
  topic-to-store relay.
"""

__version__ = "0.1.0"
