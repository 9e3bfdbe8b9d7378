"""Built-in jobs that run on a folder of input tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that
write files accept an empty ``output`` folder, defaulting to a new folder under ``spark.checkpoint.dir``.
"""
