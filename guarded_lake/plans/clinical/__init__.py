"""Clinical reports: hospital stays, costs, treatments, conditions, measurements and patient charts."""
