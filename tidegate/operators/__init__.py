"""DataFrame transformations: parsing, windows, watermarks, joins and callbacks."""
