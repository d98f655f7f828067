"""Built-in jobs for a parcel carrier's database, stored as a directory of named Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write results also accept
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Where a job's result can be expressed in plain SQL, a constant next to the job defines a DuckDB
reference query. These queries favor clarity over scalability, and the tests validate the jobs
against them.
"""
