"""Batch jobs that read from input paths and write to output paths.

``mode`` is Spark's save mode. The default, ``error``, fails if the output already exists.
"""
