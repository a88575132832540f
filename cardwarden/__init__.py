"""Card-payment loading, profiling, fraud-model training and scoring on Apache Spark."""

__version__ = "0.1.0"
