"""Analytics for coin ledgers on Apache Spark.

Each layer depends only on those listed before it:

``functions``  column expressions
``plans``      skew-resistant joins, rankings and graph algorithms
``sources``    readers and writers
``operators``  analyses implemented as DataFrame transformations
``models``     price models, forecasts and address classification
``jobs``       batch jobs that read and write files
``streaming``  tables updated incrementally from streaming sources
``queries``    every analysis as a function of a SparkSession and a data directory
"""
