"""Batch jobs and reports.

Each module exposes its logic as DataFrame transformations. Functions decorated with ``@folder_job``
run them on the tables in a data folder. Jobs that write output do so in a new folder under
``spark.checkpoint.dir``, then read it back and return it.
"""
