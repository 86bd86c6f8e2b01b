"""Spark jobs. Each is a function that takes `(spark, source)` and returns a DataFrame.

`source` is anything that `tillcards.sources.warehouse.Warehouse` can read. Jobs that depend on
the report date or other business parameters take `settings`. Jobs that write data take `output`,
which defaults to a new directory under `spark.checkpoint.dir`.

Each job has a plain SQL equivalent alongside it in `sql/<job>.sql`; the tests compare the results.
"""
