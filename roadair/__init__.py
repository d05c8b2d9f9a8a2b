"""Road traffic and air pollution analytics on Apache Spark.

Data moves through three layers: *landing* (raw JSON envelopes), *silver* (one cleaned row per
sensor or road cell per hour) and *gold* (both feeds joined by grid cell and hour).
Reports and models read from silver and gold.
"""

__version__ = "0.1.0"
