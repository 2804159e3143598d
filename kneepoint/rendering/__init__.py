"""Renderers for human-readable output: CSV sheets, index pages, charts and workbooks.

Spark computes the content and markup row by row. The resulting *chunks* are passed to
:func:`kneepoint.sinks.files.write_files`, so no document is ever assembled in memory.
"""
