"""Taxi trip and weather pipelines, marts and analyses on Apache Spark."""
