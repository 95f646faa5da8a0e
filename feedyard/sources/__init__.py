"""Readers and writers for stored tables, landing files and relational databases."""
