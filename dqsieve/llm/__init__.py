"""Operators that prepare document collections as training data for language models.

Each module holds one operator that takes and returns Spark DataFrames;
``queries`` applies them to a folder of tables.
"""
