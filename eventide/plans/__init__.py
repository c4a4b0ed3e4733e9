"""End-to-end jobs: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding one Parquet file (or folder) per table, named
``<table>.parquet``.
"""
