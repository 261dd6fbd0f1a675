"""Version history of laws and articles: page merges, history queries and audits."""
