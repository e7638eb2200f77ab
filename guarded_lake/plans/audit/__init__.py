"""Audit log jobs. Inputs have `line_no` and `line_text` columns, as returned by `AuditLog.lines`."""
