"""Analytics reports on the cleaned data.

Each report transforms silver or gold DataFrames and has a ``(spark, input_dir)`` job that runs it from raw files.
"""
