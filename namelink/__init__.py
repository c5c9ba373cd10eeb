"""namelink: link tables of person names to an identity registry with Spark.

Every public operator is a ``DataFrame -> DataFrame`` transformation, so a
whole linking job is one lazy Catalyst plan.  Runnable jobs over a folder of
Parquet tables live in :mod:`namelink.plans` and :mod:`namelink.streaming`;
the operators they compose are in :mod:`namelink.operators`, column
expressions and the similarity kernels in :mod:`namelink.functions`, and
table readers in :mod:`namelink.sources`.
"""
