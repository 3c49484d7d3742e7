"""Batch jobs, grouped by domain.

Each module exposes its logic as DataFrame transformations, and each job as a function taking
``(spark, sf_dir)`` that applies them to the source tables in the ``sf_dir`` directory.
"""
