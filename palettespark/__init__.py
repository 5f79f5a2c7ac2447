"""palettespark: per-image colour quantization and run tracking on Spark.

The package turns image tables into pixel tables, fits one k-means palette per
image inside a single distributed job, remaps every pixel to its nearest palette
colour, and keeps the run log, queues and worker monitoring of the quantization
service as DataFrame and Structured Streaming jobs.

Layout:

* ``functions`` - column expressions (exact flooring, distances, ARGB packing,
  payload JSON codecs, time buckets).
* ``sources`` - explicit-schema table readers and writers (stage tables,
  quarantine tables, PNG pictures).
* ``operators`` - DataFrame -> DataFrame operators (pixels, seeds, grouped
  k-means, quantization, payload store, run log, monitoring).
* ``plans`` - whole jobs over a folder of tables, one per published query.
* ``streaming`` - Structured Streaming versions of the run flow and monitors.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
