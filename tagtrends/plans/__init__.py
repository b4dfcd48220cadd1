"""Jobs: each reads the service's tables under a base folder and returns a DataFrame.

Every job is a function ``(spark, base_dir, **parameters) -> DataFrame`` that composes the
operators of :mod:`tagtrends.operators`. Jobs with a sink write it under the session's
shared checkpoint folder and return what the sink holds afterwards.
"""
