"""Jobs: each reads the load-board tables from a folder and returns one result DataFrame.

Every job takes `(spark, folder)`; `folder` holds the Parquet tables by name.
"""
