"""Operators that prepare text and vectors for training language models.

Each module holds one operator over Spark DataFrames; ``queries`` applies them to the
tables of a folder. Nothing outside this subpackage imports it.
"""
