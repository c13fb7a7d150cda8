"""Named jobs of ``(spark, data_dir)``.

Each job reads the tables of a data folder (``<data_dir>/<table>.parquet``)
and returns one lazy DataFrame; jobs that store tables write them under the
session's checkpoint folder (``spark.checkpoint.dir``) and return what they
stored, read back.
"""
