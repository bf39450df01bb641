"""The reporting tables, metrics, checks and reports, each a function of DataFrames."""
