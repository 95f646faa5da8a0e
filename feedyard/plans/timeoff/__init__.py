"""Time-off request pipelines, from the HR report to the reconciled table."""
