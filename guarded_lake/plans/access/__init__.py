"""Access control: authorization decisions, role-based views and access request audits."""
