"""Music-catalogue popularity analytics on Apache Spark.

The package loads a music catalogue (tracks, audio features, albums, artists,
genres and their bridge tables) and a flat track export, and runs the
project's analyses as distributed DataFrame / Spark SQL jobs:

* descriptive analyses by artist, genre and popularity band
  (``trackstats.plans.analyses``),
* catalogue typing, integrity checks and cascading deletes
  (``trackstats.plans.catalogue``),
* feature correlation and popularity models with their evaluation
  (``trackstats.plans.training``),
* the relational examples over flight-route counts
  (``trackstats.plans.flights``),
* streaming ingestion of export files (``trackstats.streaming``).

Every job takes the caller's ``SparkSession`` and returns a DataFrame; nothing
row-level is collected to the driver.
"""

__all__ = ["schemas"]
