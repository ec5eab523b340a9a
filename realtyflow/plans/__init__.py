"""Published queries and jobs.

Every query function takes ``(spark, root)``, where ``root`` is the folder of
landing tables (``<root>/<table>.parquet``), and returns a lazy DataFrame.
Queries that write (sinks and jobs) write under a fresh folder inside the
session's shared checkpoint folder and return what they read back.
"""
