"""Drivers, vehicles and devices."""
