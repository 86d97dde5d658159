"""meterline: a Spark warehouse for monthly taxi-trip drops.

The package validates, keys and deduplicates raw monthly trip files, loads them
incrementally behind a high-water mark, builds a star schema of trips, zones and
dates, ranks pickup zones into monthly demand tiers, keeps type 2 history of those
tiers and checks the results with declarative data-quality rules.

Layout:

* ``sources``   -- explicit source schemas, readers that align drifted layouts, sinks.
* ``functions`` -- column expressions (trip key, minute boundaries, exact rounding ...).
* ``operators`` -- reusable DataFrame -> DataFrame steps (validity, dedup, tiers, SCD2,
  checks, incremental loads).
* ``plans``     -- the warehouse models and reports composed from the operators.
* ``streaming`` -- the same loads driven by Structured Streaming file sources.
"""

__version__ = "0.1.0"
