"""Column expressions for contacts, timestamps, CSV fields, coordinates and distances."""
