"""Employee profiles, HR groups and the links between them."""
