"""Payment-risk analytics on Spark.

Builds fraud features from a card-payment feed, screens them against the
fraud label, trains and applies a class-weighted boosted-tree model, tunes
decision thresholds on an exact precision-recall curve and validates the
out-of-time split.  Every stage is a DataFrame transformation, so Catalyst
plans it and the work spreads over the cluster.

Subpackages:

* ``sources``   -- declared schemas, readers, cleaning rules and sinks
* ``functions`` -- column expressions (calendar, price, card, geography, statistics)
* ``operators`` -- DataFrame operators (history, velocity, entity statistics,
  screening, evaluation, validation, encoding, model)
* ``plans``     -- multi-step batch jobs that write tables and keep restart state
* ``streaming`` -- Structured Streaming jobs over the live feed
* ``jobs``      -- ready-made jobs of ``(spark, data_dir)`` returning a DataFrame
"""

__version__ = "0.1.0"
