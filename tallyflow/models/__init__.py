"""Models trained on log data. Each can be saved, loaded and applied to new data."""
