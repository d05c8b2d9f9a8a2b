"""I/O for the input tables, landing zone, warehouse tables and catalog."""
