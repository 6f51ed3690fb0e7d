"""Column expressions for cleansing and the calendar."""
