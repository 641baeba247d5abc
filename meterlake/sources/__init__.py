"""Raw input readers and lakehouse table I/O."""
