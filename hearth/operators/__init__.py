"""Reusable analysis operators: plain functions from DataFrame to DataFrame.

Each operator is built from Spark's own expressions, aggregations, joins and
windows, so Catalyst can prune columns, push filters and plan the shuffles.
"""
