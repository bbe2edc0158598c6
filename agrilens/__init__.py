"""agrilens: a Spark engine for yearly crop-statistics panels.

Raw response records become a panel (entity x year x product), the panel
becomes per-entity features, and features become segments; every stage and
every query over them is a DataFrame job.
"""

__version__ = "0.1.0"
