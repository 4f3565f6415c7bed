"""Entity resolution jobs that identify customer records belonging to the same person."""
