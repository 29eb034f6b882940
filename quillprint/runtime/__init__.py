"""How jobs use the cluster: the session, the shared work folder, size checks and parallelism."""
