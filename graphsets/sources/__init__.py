"""I/O utilities for text formats, versioned tables and directories."""
