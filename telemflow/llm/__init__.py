"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to DataFrames with its own
parameters. ``queries`` holds ready-to-run jobs over a folder of tables.
"""
