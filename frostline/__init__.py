"""Batch and streaming analytics for temperature sensor feeds, built on PySpark.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations,
``sources`` and ``sinks`` handle I/O, ``streaming`` runs restartable micro-batch jobs, and ``plans``
composes these into deployable jobs.
"""

__version__ = "0.1.0"
