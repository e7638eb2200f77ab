"""I/O for folders, stored tables, delivered files and the audit log."""
