"""Column functions for arrays and text."""
