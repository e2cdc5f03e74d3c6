"""Predefined jobs with the signature ``job(spark, data_dir) -> DataFrame``.

``data_dir`` contains the exports as ``raw_<name>.parquet``. Jobs that write output also accept an
output path, which defaults to the application's scratch directory.
"""
