"""Retail demand forecasting and stock-out risk on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``plans`` batch jobs over stored tables, ``streaming`` their incremental
counterparts, and ``queries`` predefined queries over a directory of Parquet tables. ``llm`` is a
separate subpackage for text corpus preprocessing.
"""

__version__ = "0.1.0"
