"""Batch analyses.

Each module defines DataFrame transformations, followed by the jobs that apply them to the tables
in a folder. A job takes ``(spark, data_dir)``, plus ``out_dir`` if it writes output.
"""
