"""Accounts-payable analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` reusable DataFrame transformations,
``sources`` and ``sinks`` readers and writers, and ``plans``, ``models`` and ``streaming`` the jobs.
"""

__version__ = "0.1.0"
