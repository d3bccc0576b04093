"""Job definitions. Each takes a SparkSession and the ``source`` location of the raw tables, and returns a DataFrame.

If ``source`` contains published clean tables, jobs read those instead of cleaning the raw tables again.

Jobs that write tables also take an ``output`` directory, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
