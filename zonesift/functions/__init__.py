"""Column expressions for domain names, IP addresses, DNS records, mail policies, flags and markup."""
