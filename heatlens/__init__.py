"""heatlens: urban heat island analytics on Apache Spark.

The package turns ground temperature readings, building footprints,
satellite scenes and station weather into DataFrames, cleans and profiles
them, samples rasters at points, derives vegetation and surface-temperature
layers, and trains and applies MLlib regression models for the urban heat
island (UHI) index.

Layout:

* ``functions``  -- ``Column -> Column`` building blocks (projection, spectral
  indices, text parsing, polygon geometry).
* ``sources``    -- table readers with declared schemas, and sinks.
* ``operators``  -- reusable ``DataFrame -> DataFrame`` operators (scene
  search, pixel sampling, exact quantiles, proximity joins, connected
  components, as-of matching, row numbering, models).
* ``plans``      -- end-to-end jobs; each takes ``(spark, data_dir)`` and
  returns a DataFrame.
* ``streaming``  -- Structured Streaming and incremental loads.
"""

__version__ = "0.1.0"
