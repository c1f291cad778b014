"""Statistical models of the sales data, implemented as DataFrame transformations."""
