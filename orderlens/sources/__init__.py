"""Table schemas, loading with schema-drift checks, and warehouse publishing."""
