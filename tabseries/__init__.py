"""Loading, profiling and modelling of tables and keyed daily series on Apache Spark."""

__version__ = "0.1.0"
