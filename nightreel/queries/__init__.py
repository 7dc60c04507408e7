"""Entry points for all jobs and analyses. Each takes `(spark, folder)` and returns a DataFrame.

`folder` contains the raw input tables. For analyses of the cleaned tables it may also be the root
of a refreshed warehouse. Functions that write data take an `output` root, which defaults to a new
folder under `spark.checkpoint.dir`. Most functions also take the study's `rules`.

A `.sql` file next to a function is an independent DuckDB reference implementation used in tests.
"""
