"""A versioned archive of Arabic regulations on Spark: from fetched pages to a reporting star schema."""
