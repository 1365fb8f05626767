"""Data profiling operators, each covering all columns of a DataFrame in a few scans."""
