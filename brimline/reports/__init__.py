"""The release gate, model diagnostics and planning reports."""
