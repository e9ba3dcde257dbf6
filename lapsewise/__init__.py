"""lapsewise: churn analytics for betting activity logs on Apache Spark.

From a raw daily activity log the library builds one feature row per customer,
labels churners by inactivity, fits and persists preprocessing state and MLlib
classifiers, scores new activity uploads, and reports evaluation tables over
logged churn scores. Every step is a Spark DataFrame job, so the same code runs
on a laptop and on a cluster.

Sub-packages:

* ``sources``   -- readers and writers for the activity log, uploads and scores.
* ``functions`` -- column expressions: date parsing, text-to-number parsing, hashing.
* ``operators`` -- DataFrame-to-DataFrame building blocks (features, labels, ...).
* ``plans``     -- composed runs: preprocessing state, training, scoring, analysis.
* ``streaming`` -- Structured Streaming versions of the ingest and summary jobs.
* ``jobs``      -- one function per named query, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
