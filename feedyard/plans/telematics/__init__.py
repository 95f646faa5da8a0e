"""Trips, inspections, exceptions and violations from the telematics service."""
