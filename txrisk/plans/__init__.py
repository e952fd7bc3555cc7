"""Complete jobs over a folder of tables.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
production defaults, reads the tables it needs from ``data_dir`` and returns
a DataFrame (lazy unless the job must write or fit on the way).

* ``evaluation_jobs``  - model quality from the stored prediction log.
* ``monitoring_jobs``  - dashboard panel numbers.
* ``transaction_jobs`` - loading, features, events, split and class balance of the history.
* ``message_jobs``     - decoding, deduplication and checks of topics and requests.
* ``model_jobs``       - design matrix, fits, tuning, training and batch scoring.
* ``scoring_jobs``     - request scoring and sample publishing.
* ``stream_jobs``      - the streaming jobs run over a stored topic.

Modules that can state their result in SQL carry it as ``*_SQL`` constants
(DuckDB dialect) collected in ``ORACLES``; the tests compare job and SQL.
"""
