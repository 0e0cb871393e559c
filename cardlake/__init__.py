"""cardlake: curation and fraud analytics for card-transaction exports on Apache Spark.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
column expressions, so Catalyst sees one lazy plan per job and can prune,
push down and pipeline it.  See ``README.md`` for the module map.
"""

__version__ = "0.1.0"
