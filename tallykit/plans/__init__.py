"""The jobs: each reads the tables of a data folder and returns a DataFrame.

Jobs take ``(spark, data_dir)`` plus optional keyword parameters (output
folders, thresholds, seeds).  Output folders default to fresh folders under
the cluster's shared ``spark.checkpoint.dir``.
"""
