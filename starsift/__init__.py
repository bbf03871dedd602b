"""Profile, clean, featurize and classify product reviews with PySpark."""

__version__ = "0.1.0"
