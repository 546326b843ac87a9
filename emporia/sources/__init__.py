"""Source schemas, readers, writers and versioned publishing."""
