"""The catalogue tables, declared schema, validation, views, quality reports and versioned publishing."""
