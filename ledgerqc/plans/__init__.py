"""Composite jobs built from the operators: the duplicate report, detection, the full run."""
