"""Jobs and query entry points built from the operators.

* :mod:`tagpulse.plans.reports` - the trend report job (15 CSV folders).
* :mod:`tagpulse.plans.ingest_job` - parse a dump once into reusable tables.
* :mod:`tagpulse.plans.export` - single-file CSV export.
* :mod:`tagpulse.plans.catalog` - every analysis as ``f(spark, data_dir)``
  over a folder of loaded tables (``post_xml``, ``question_posts``,
  ``answer_posts`` as parquet).
"""
