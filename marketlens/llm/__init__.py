"""Preparation of text for training language models: filters, deduplication, scoring and encoding.

Each module holds one operator that takes DataFrames and its own parameters;
``jobs`` applies them to a folder of tables.
"""
