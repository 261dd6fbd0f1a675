"""Skew-resistant DataFrame operators that stay balanced when a hot key holds a large share of the rows."""
