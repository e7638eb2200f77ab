"""Models trained on lake data. None of them reads names, SSNs, addresses or phone numbers."""
