"""Every analysis as a function of a session and a folder of tables (see ``sources.tables``).

Where plain SQL can state a query's result, the constant ``<NAME>_SQL`` beside it does so in
DuckDB's dialect. It serves as a specification, and the tests compare the two.

Queries that write files write them to the scratch folder.
"""
