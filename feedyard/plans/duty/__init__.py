"""Duty-status logs and the hours of service derived from them."""
