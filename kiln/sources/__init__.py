"""Reading source tables and extract files, and writing warehouse tables."""
