"""I/O for source CSV files, input tables, warehouse tables and scratch directories."""
