"""Parse raw page text into metadata, chapters, articles and effective dates, without a shuffle."""
