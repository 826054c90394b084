"""Market-basket analytics and personalised product recommendations on Apache Spark."""

__version__ = "0.1.0"
