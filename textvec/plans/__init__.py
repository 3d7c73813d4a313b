"""Jobs and reports. Functions of ``(spark, data_dir)`` read the pipeline's
tables from a folder of Parquet tables and return a DataFrame; the others
take DataFrames, table names and paths so they can run on a catalog."""
