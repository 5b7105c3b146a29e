"""Retail sales and stock analytics on Apache Spark."""
