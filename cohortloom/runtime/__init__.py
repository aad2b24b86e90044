"""How jobs use the cluster: the session, shared scratch space, size checks and concurrent writes."""
