"""Full-table data profiling: shape, data types, missing values, summary statistics and value counts."""
