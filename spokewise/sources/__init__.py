"""Extract schemas, readers and the table store."""
