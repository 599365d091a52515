"""Data quality checks for landing files and stored trips."""
