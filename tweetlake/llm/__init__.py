"""Operators that turn raw text, page archives and vectors into training data.

Each module holds one operator: a function from DataFrame to DataFrame that
takes its tables, file paths and thresholds as arguments. ``queries`` applies
them to a folder of tables. Nothing outside this subpackage imports it.
"""
