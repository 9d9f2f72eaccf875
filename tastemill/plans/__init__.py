"""Building blocks for skew-resistant, fault-tolerant query plans."""
