"""Spark jobs that turn a haulage company's raw feeds into up-to-date, query-ready tables.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and
writers, ``plans`` the batch jobs for each domain, and ``streaming`` their streaming equivalents.
"""
