"""Typed readers for the raw feeds: each function takes a DataFrame of raw rows and returns parsed columns."""
