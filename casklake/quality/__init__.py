"""Data quality checks for the star schema, audits of the sales lines, and repairs for the issues found."""
