"""Analysis of connection traces joined with firewall decisions."""
