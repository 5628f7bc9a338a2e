"""Reports and models over parsed feeds, implemented as DataFrame transformations."""
