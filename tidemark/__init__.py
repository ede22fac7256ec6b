"""Keep a versioned store of published statistical indicators up to date, on Spark.

The package refreshes the indicator and area-type catalogues, plans which
(indicator, area type) pairs need loading, cleans and appends downloaded
rows, logs failures, and reports on the stored history.

Subpackages:

* ``sources``   -- reading the tables, feeds and downloads; the store's writes.
* ``functions`` -- column expressions for dates, feed text, ordering and sizing.
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- runnable jobs taking a session and a folder of tables.
* ``streaming`` -- the same loading and monitoring as Structured Streaming jobs.
"""

__version__ = "0.1.0"
