"""Search, graph analyses, sketches and ML models over the stored history."""
