"""Spark jobs that turn raw browser telemetry into daily tables, profiles and experiment reports."""

__version__ = "0.1.0"
