"""Operators that prepare training text: deduplication, scoring, mixing, encoding.

Each module holds one operator that takes and returns DataFrames;
:mod:`blotter.llm.queries` applies them to the tables of a data folder.
"""
