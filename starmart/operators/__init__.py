"""Generic table-level jobs: DataFrames in, DataFrames out, no retail names."""
