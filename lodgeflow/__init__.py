"""lodgeflow: Spark jobs that turn landed monthly tourism statistics into reporting tables.

The package is layered:

* ``functions`` -- column expressions (lenient number parsing, period checks, month bit masks).
* ``sources``   -- table readers with declared schemas, XML reply parsing and table writers.
* ``operators`` -- pure ``DataFrame -> DataFrame`` steps (code lists, series rules, geo, merge).
* ``plans``     -- the runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the landing jobs.
"""

__version__ = "0.1.0"
