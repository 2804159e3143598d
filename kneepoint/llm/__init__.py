"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and its own parameters; :mod:`kneepoint.llm.queries` applies them
to a folder of tables. Nothing else in the library depends on this package.
"""
