"""rollbook: a PySpark warehouse for school-district student data.

Raw feeds (student export, attendance, enrolment, screening and state test
results) are cleaned, deduplicated in input order, ranked within cohorts and
loaded into a star schema of dimensions and facts stored as Parquet.

Layers:
  functions   Column expressions (parsing, school years, labels, names).
  operators   DataFrame operators (keep-first, cohort ranks, rollups, reshapes,
              data-quality checks).
  sources     Readers for landed tables, CSV exports and database views.
  warehouse   Table specs, a versioned Parquet table store, load audit,
              schema migration and JDBC export.
  plans       Feed loads, reporting views and analytics reports.
  streaming   Structured Streaming jobs that keep facts current.
"""

__all__ = ["functions", "operators", "sources", "warehouse", "plans", "streaming"]
