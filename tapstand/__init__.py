"""Profile, clean, analyse and model water point data on Apache Spark.

``functions`` and ``operators`` work on any labelled table, ``models`` wraps MLlib, and ``sources``
handles I/O. ``plans`` and ``streaming`` contain the built-in water point jobs.
"""

__version__ = "0.1.0"
