"""Batch jobs that load, refresh, repair and publish the warehouse."""
