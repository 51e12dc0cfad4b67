"""Word counts over text lines and documents."""
