"""Text preprocessing for language model training: filtering, deduplication, scoring, mixing and encoding.

Operators take DataFrames of documents with at least ``doc_id`` (an integer) and ``text``. Unless
documented otherwise, null text is treated as empty, reports have one row per input row (including
duplicates and null IDs), empty input yields empty output, and extra columns are ignored regardless
of their names. Functions that return documents preserve all input columns.
"""
