"""txrisk: card-transaction fraud scoring, evaluation and monitoring on Spark.

The package is organised by what a module holds:

* ``functions``  - column expressions (feature formulas, JSON field access).
* ``sources``    - table, message-topic and model-store readers and writers.
* ``operators``  - DataFrame -> DataFrame steps (validation, features,
  evaluation, sampling, training, scoring, monitoring).
* ``plans``      - complete jobs over a folder of tables, one function per job.
* ``streaming``  - Structured Streaming versions of the feature, scoring and
  monitoring jobs.
"""

__version__ = "0.1.0"
