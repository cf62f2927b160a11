"""Validation rules for each dataset, and the logic to repair or reject invalid rows."""
