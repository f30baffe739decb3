"""Pattern mining across sessions and users: co-occurrence, account rings and browsing graphs."""
