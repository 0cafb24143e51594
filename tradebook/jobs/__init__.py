"""Ready-made jobs over a folder of input tables.

Each job takes a Spark session and the folder that holds the input tables as
Parquet (``feed_rows``, ``landing_files``, ``run_history``, ``workbook_cells``,
``desk_trades``) and returns a DataFrame.
"""
