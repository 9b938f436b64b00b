"""Report, check and detection operators: DataFrames in, one DataFrame out."""
