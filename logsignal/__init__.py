"""Behavioural anomaly detection on activity logs, written as Spark DataFrame jobs.

Subpackages:

* ``functions`` - column expressions (token pairs, field splitting, vector maths).
* ``sources``   - parsers and readers for the raw inputs (link logs, login logs,
  page events, stored vectors) and the writers for saved artefacts.
* ``operators`` - the analyses: transition model, link graph, connected
  components, degree growth, label-propagation communities, autoencoder.
* ``plans``     - end-to-end jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
