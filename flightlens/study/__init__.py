"""Stages of the delay study. Each takes DataFrames, writes reports to the run's folder and returns a DataFrame."""
