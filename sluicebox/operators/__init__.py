"""Operators that turn DataFrames into DataFrames or fitted models, independent of any path or input table."""
