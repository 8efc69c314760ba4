"""Operators for preparing language-model training data: quality, duplicates, secrets, toxicity, tokens, archives.

Nothing else in ``inflow`` imports this package. Each module holds one
operator over DataFrames and a ready-made job ``job(spark, data_dir)`` that
runs it over a standard table.
"""
