"""Warehouse-wide jobs and health checks."""
