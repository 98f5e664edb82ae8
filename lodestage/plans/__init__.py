"""End-to-end jobs over a folder of input tables; each takes ``(spark, tables_dir)``."""
