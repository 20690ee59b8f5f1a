"""Column expressions shared by the queries: parsing, screening and formats."""
