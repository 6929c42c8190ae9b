"""Named jobs. Each query function takes ``(spark, data_dir)`` plus optional
parameters, reads the landed tables of ``data_dir`` and returns a lazy DataFrame."""
