"""Building blocks for query plans that handle data skew.

This package contains no ledger-specific logic.
"""
