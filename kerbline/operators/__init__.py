"""Transit logic as DataFrame transformations, independent of data lake storage."""
