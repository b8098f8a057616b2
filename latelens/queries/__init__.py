"""Named runnable queries.

Every function here takes ``(spark, raw_dir)``: a session and the folder that
holds the raw tables as ``<table>.parquet``. It returns a DataFrame (lazily
planned unless the job's purpose is to write something). Jobs that write
take their output folders as keyword arguments and otherwise default to a
stable folder under ``spark.checkpoint.dir``.
"""
