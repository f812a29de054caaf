"""Generic DataFrame transformations with no account- or trade-specific logic."""
