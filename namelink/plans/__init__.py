"""Runnable jobs: each public function takes ``(spark, data_dir)`` and returns a
DataFrame over the source tables of that folder."""
