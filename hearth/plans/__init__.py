"""Named analysis jobs over a folder of register tables.

Every job is a function ``job(spark, tables_dir) -> DataFrame``. Where a job's
result can be stated in SQL, the SQL sits beside the job as a constant named for
what it computes; it runs over views named after the tables and serves as an
independent check of the Spark plan.
"""
