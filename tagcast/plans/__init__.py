"""Named jobs over the stored tables. Each takes ``(spark, data_dir)`` and
returns a lazy DataFrame built from the operators."""
