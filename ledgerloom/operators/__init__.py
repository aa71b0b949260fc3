"""Analytical transformations that take DataFrames and return a DataFrame.

Arguments named ``transactions``, ``vout``, ``vin``, ``blocks``, ``prices``, ``fx_rates`` and
``labels`` follow the schemas in ``ledgerloom.sources.tables.Tables``. They may contain nulls,
duplicate rows and dangling references; each operator documents how it handles duplicates.
"""
