"""Location-based outlet features: points of interest, weather and outlet density."""
