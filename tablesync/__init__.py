"""tablesync: keep keyed inventory and billing tables in sync with operational sources on Spark.

The library reads operational tables (Parquet or JDBC), builds the six sync feeds
(customer links, employees, billing customers, survey, corporate customers and
corporate circuits), stages each extract as an immutable snapshot and upserts it
into a versioned target with SQL ``MERGE`` semantics: matches are updated, new
keys inserted, nothing is deleted, NULL keys never match and a target row that
meets several source rows rejects the whole merge.

Modules:

* ``functions`` - column expressions (text cleansing, key comparison, label building).
* ``operators`` - DataFrame-to-DataFrame building blocks (filters, joins, upsert, audit).
* ``sources`` - table readers, schema checks, JDBC scans, snapshots and target versions.
* ``plans`` - the feeds, merges, data-quality reports and sync pipelines.
* ``streaming`` - Structured Streaming jobs over the billing change feed.
"""

from tablesync.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
