"""Column expressions for timestamp arithmetic, record keys and the Avro wire format."""
