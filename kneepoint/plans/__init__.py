"""Batch jobs, grouped by subject.

Every job takes a session and a :data:`~kneepoint.sources.tables.Source` and returns a DataFrame.
Jobs that also write output take an ``output_dir`` (see :class:`kneepoint.sinks.Output`) and write
eagerly. The others are lazy, except for ``thin_retest_points``, which runs its passes when it is
called.
"""
