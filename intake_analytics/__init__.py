"""PySpark pipelines for weekly nutrition coaching reports and related data processing."""

__version__ = "0.2.0"
