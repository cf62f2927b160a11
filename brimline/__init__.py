"""Estimate each retail outlet's potential volume without credit, stock or delivery constraints."""

__version__ = "0.1.0"
