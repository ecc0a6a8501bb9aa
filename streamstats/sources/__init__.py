"""Readers that turn stored inputs into DataFrames."""
