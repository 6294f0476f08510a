"""Collect and analyze social media posts about violence with Apache Spark, in batch and streaming modes."""

__version__ = "0.1.0"
