"""Per-outlet feature engineering and feature matrix assembly."""
