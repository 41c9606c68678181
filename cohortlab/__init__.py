"""cohortlab: learning analytics and experiment analysis on Apache Spark.

The package turns raw course exports (answer logs, tutor message logs, saved
result matrices, design manifests, staff rosters) into first-try results,
progress, mastery and study findings.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
optimizer sees one declarative plan per job.

Layout:

* ``sources``   readers that turn exports into typed tables, and sinks
* ``functions`` column-level helpers (text cleaning, hashing, times, names)
* ``operators`` table-level operators (results, scoring, design, statistics,
                Bayesian tests, surveys, linkage, rosters, delivery)
* ``plans``     end-to-end jobs over a folder of Parquet tables
* ``streaming`` incremental jobs (daily answer counts, delivery outbox)
"""

__version__ = "0.1.0"
