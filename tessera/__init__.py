"""tessera: Spark-native jobs for traffic streams, playback logs, posts, prices and matches.

Every job is a plain ``DataFrame -> DataFrame`` composition over the Spark
DataFrame API, so Catalyst can push filters into the Parquet scan, prune
columns and pick join strategies.  ``tessera.plans`` holds the end-to-end
jobs, each taking ``(spark, base_dir)`` where ``base_dir`` holds one Parquet
file per table.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
