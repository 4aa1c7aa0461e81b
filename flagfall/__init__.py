"""Taxi trip ingestion, quality control and analytics on Apache Spark."""
