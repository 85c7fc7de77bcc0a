"""Preparing text for training language models: filters, duplicates, mixing and token files.

Every operator takes DataFrames and returns a DataFrame; ``jobs`` applies them to a folder
of tables.
"""
