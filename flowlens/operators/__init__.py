"""Reusable DataFrame operators that return transformed DataFrames or small sets of fitted statistics."""
