"""Write web archives (WARC 1.1), index them by URL, and read individual records."""
