"""Reports built from decoded profiles, log lines and the profile table."""
