"""Marketplace analytics queries.

Each query takes a SparkSession and a table source, and returns a DataFrame. Strings are compared
exactly unless a query says otherwise, so a misspelt status or country counts as a distinct value.
"""
