"""Named jobs: each takes ``(spark, data_folder)`` and returns a DataFrame."""
