"""End-to-end jobs. Each takes DataFrames (or a folder of raw tables) and returns a DataFrame."""
