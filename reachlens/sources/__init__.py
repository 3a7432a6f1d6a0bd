"""Declared schemas, readers, loaders, sinks and the data-quality report."""
