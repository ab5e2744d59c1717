"""Preparing and publishing freight-platform data on Spark.

Subpackages: ``sources`` (readers and declared schemas), ``sinks`` (warehouse,
relational, keyed and folder writers), ``functions`` (column expressions),
``operators`` (table-to-table steps and user-function application), ``plans``
(the jobs, each a function of a session and its inputs) and ``streaming``
(the continuous forms of the jobs).
"""
