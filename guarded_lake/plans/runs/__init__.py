"""End-to-end pipeline runs, from delivered files to marts."""
