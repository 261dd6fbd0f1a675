"""Extract law URLs, page text and the document catalog from fetched HTML."""
