"""Jobs: each takes a SparkSession and the folder holding the tables.

Every job reads the tables it needs from ``tables_dir`` (Parquet files named
``<table>.parquet``) and returns a DataFrame.  Jobs that also write results
take an optional ``out_dir``; by default they write under the session's
``spark.checkpoint.dir``.
"""
