"""Predefined queries over a directory of input tables.

Every public query function takes a SparkSession and the input directory, and returns a DataFrame.
Queries that run a table-writing job send its output to scratch space. To persist the tables,
call the job in `caretrail.plans` or `caretrail.streaming` with your own store.
"""
