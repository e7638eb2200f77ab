"""Inner-product nearest neighbour search: `index` builds inverted lists, `scan` scans them, `search` routes queries."""
