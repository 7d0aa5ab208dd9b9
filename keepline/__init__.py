"""Subscriber retention analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``models`` training
and scoring code, and ``sources`` readers and writers. ``plans`` and ``streaming`` compose them
into jobs that take a Spark session and a directory of source tables.
"""

__version__ = "0.1.0"
