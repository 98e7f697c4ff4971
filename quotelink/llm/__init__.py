"""Preparation of text collections for training language models.

Every module holds one operator on DataFrames and, below it, the report that
applies the operator to a corpus folder. Nothing outside this package imports it.
"""
