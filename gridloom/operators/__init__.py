"""Grid operators, implemented as DataFrame-to-DataFrame transformations."""
