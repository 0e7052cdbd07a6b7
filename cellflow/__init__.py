"""cellflow: mobility analytics over cellular signaling records, built on Spark.

Signaling records are rows of (subscriber, time, serving cell). The library
cleans them, turns them into visits, stays and trips, and computes per-subscriber
and population measures (origin-destination matrices, commuting flows, present
population, cell load) as Spark DataFrame plans that run unchanged from a laptop
to a large cluster.
"""

__version__ = "0.1.0"
