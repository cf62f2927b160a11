"""Estimators of an outlet's monthly volume ceiling, and the ensembles that combine them."""
