"""Review analytics for product teams, implemented as DataFrame transformations."""
