"""Road-safety statistics on casualties, crash timing, vehicles, drivers and free-text fields."""
