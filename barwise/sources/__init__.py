"""Input schemas, readers and the table store."""
