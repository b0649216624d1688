"""Named end-to-end jobs taking ``(spark, data_dir)``."""
