"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames; :mod:`adwarehouse.llm.queries`
applies them to a folder of tables.  Nothing outside this package imports it.
"""
