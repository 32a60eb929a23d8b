"""lanecast: freight-rate auditing, cleaning, modelling and scoring on Apache Spark.

Every job is a DataFrame plan: profiles are wide aggregates, set comparisons
are joins, fitted statistics are small aggregate results, and the price models
are Spark ML stages.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
