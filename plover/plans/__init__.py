"""Complete jobs. Each reads the named tables from a folder and returns a DataFrame."""
