"""Duplicate-record matching for dirty bibliographic tables, built on Spark.

The package turns raw publication records and candidate key pairs into
per-pair features, a boosted-tree matcher, evaluation metrics, review tables
and positional answer files.  Every step is a DataFrame job:

* ``bibmatch.sources``   -- readers and writers (parquet tables, CSV shards,
  JSON lookups, submission files) and the shared work folder.
* ``bibmatch.functions`` -- column expressions (lenient numbers, text
  normalisation, title cleaning, token-set similarity, label encoding).
* ``bibmatch.operators`` -- ``DataFrame -> DataFrame`` building blocks
  (lookup resolution, record repair, pair attachment, features, matching,
  metrics, review, versions, validation, sketches, lemmatisation).
* ``bibmatch.plans``     -- end-to-end jobs over a folder of tables, each a
  function of ``(spark, data_dir)``.
* ``bibmatch.streaming`` -- incremental and streaming record and pair jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
