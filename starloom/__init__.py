"""starloom: a Spark-native product-review warehouse.

Raw review, product and price-band deliveries are cleaned into staging tables,
loaded incrementally into a star schema (category, product, reviewer, calendar
and versioned price-band dimensions plus an insert-only review fact) and
summarised by reports. Every step is a DataFrame plan that Catalyst optimises
and that scales with the cluster; the driver only ever handles a few scalars.

Sub-packages:

* ``functions``  - Column-level cleaning and date helpers.
* ``operators``  - reusable relational building blocks (top-1 per key, dense
  surrogate keys, size-checked broadcast, SCD helpers).
* ``sources``    - readers with fixed schemas and table/CSV/JDBC sinks.
* ``plans``      - the warehouse loads, reports and analytics.
* ``streaming``  - Structured Streaming versions of the ingest and fact jobs.
"""

from starloom.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
