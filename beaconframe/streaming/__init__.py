"""Structured Streaming jobs that update tables incrementally as files arrive.

Jobs run continuously or process their backlog on a schedule. The ``(spark, data_dir)`` entry points replay
a data directory through a job in several micro-batches, with restarts, and return the resulting table.
"""
