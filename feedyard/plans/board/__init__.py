"""Jobs for the load board's hauled loads and grading results."""
