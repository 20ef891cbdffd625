"""Feature engineering and rating classification for movie catalogues on Apache Spark."""

__version__ = "0.1.0"
