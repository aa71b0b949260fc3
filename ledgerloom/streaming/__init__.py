"""Tables maintained incrementally with Structured Streaming.

Ledger rows can arrive months late, so streams use no watermarks and never drop late data. Results
do not depend on arrival order, micro-batch boundaries or restarts.
"""
