"""Sources and sinks: declared schemas, readers, loaders and report writers."""
