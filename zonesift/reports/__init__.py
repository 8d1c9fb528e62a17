"""Reports on the domain feed, scans, mail, hosting, threats and home pages."""
