"""User-facing jobs and queries, with one package per business area.

`jobs.py` contains entry points that take input and output directories, then validate and publish
their results. `queries.py` contains named queries as functions of `(spark, data_dir)`, with the
standard settings as keyword defaults; a query that returns a job's output runs that job in a
scratch directory. The `.sql` files are reference implementations that the tests compare against.
"""
