"""Jobs that read the stored tables and answer one question each.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one ``<table>.parquet`` per
table, and returns a DataFrame. Jobs whose task includes saving a result write it to a new
folder under the session's shared folder (``spark.checkpoint.dir``) and return the saved
table. Where plain SQL can state a job's answer, the SQL sits beside the job as a constant
named ``<JOB>_SQL``; it reads the tables as views of the same names.
"""
