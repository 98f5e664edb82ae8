"""lodestage: batch and streaming load/unload with text analytics, on Spark.

The package moves data between files, message streams and tables the way a
bulk loader does (stage the rows as files, then load the files), and profiles
large text collections (word counts, line statistics, sketches).

Layout:

* ``functions`` -- column expressions (tokenizers, text renderers, field
  codecs, JSON message parsing).  No Python runs per row.
* ``operators`` -- DataFrame -> DataFrame transforms built from them.
* ``sources`` -- readers and writers: text files, CSV/Parquet stages,
  catalog tables behind declared schemas, JDBC, message tables.
* ``streaming`` -- Structured Streaming jobs: staged ingest, continuous
  loads, running counts.
* ``plans`` -- end-to-end jobs that read a folder of input tables and run
  one pipeline each; every job takes ``(spark, tables_dir)``.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
