"""Jobs that build, update and audit the contact directory's documents."""
