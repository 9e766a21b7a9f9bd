"""Event-stream analytics on PySpark.

Plain ``DataFrame -> DataFrame`` functions that serve batch tables and
Structured Streaming alike: log ingestion, word counts, keyed running
aggregates, count/tumbling/sliding/session windows, watermarks and late-event
audits, dimension and location enrichment, and idempotent delivery of live
counts to files, SQL tables and key-value stores.
"""

__version__ = "0.1.0"
