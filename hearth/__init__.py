"""hearth: Spark-native preparation, classification and clustering of property-sale registers.

The package is organised as plain functions over DataFrames:

* ``sources``   -- reading and writing CSV files and the landed extract lines.
* ``functions`` -- column expressions (parsing, hashing, coding) that stay inside the JVM.
* ``operators`` -- reusable DataFrame-to-DataFrame operators (cleaning, quantiles, encoding,
  sampling, metrics, classifiers, clustering, change records).
* ``plans``     -- the named analysis jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming versions of the ingest and merge jobs.
"""

__version__ = "0.1.0"
