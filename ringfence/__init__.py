"""ringfence: loan-application fraud analytics on Apache Spark.

The package turns raw intake logs, labelled application extracts, scoring
request bodies and served-prediction logs into validated, pseudonymized
feature tables, trained and evaluated fraud models, scored tables and
streams, and monitoring aggregates.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions and
MLlib, so Catalyst plans, prunes and pushes down the work.

Subpackages:

* ``functions``  - column expressions (hashing, rounding, national ids, bands)
* ``sources``    - table readers, CSV and JSON request decoding, model bundles
* ``operators``  - table-level operators (counters, features, evaluation, ...)
* ``plans``      - end-to-end jobs that read a folder of tables and return
                   or write their result
* ``streaming``  - Structured Streaming versions of ingestion, scoring and
                   monitoring
"""

__version__ = "0.1.0"
