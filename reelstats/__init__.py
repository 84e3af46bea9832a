"""reelstats: movie-catalogue, click-stream and rating analytics on Spark.

The package is organised by role:

* ``functions`` - column expressions (id and time parsing, text formats).
* ``sources`` / ``sinks`` - reading inputs and writing results safely.
* ``operators`` - DataFrame-to-DataFrame building blocks shared by batch and
  streaming jobs.
* ``streaming`` - Structured Streaming jobs over the click log.
* ``plans`` - named queries and jobs over a folder of tables, each taking
  ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
