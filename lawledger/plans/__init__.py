"""Batch jobs that write to a warehouse: collect, load, refresh and the daily run that orchestrates all three."""
