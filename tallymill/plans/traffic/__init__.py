"""Packet trace analysis: host connectivity, flows, scans and capture quality."""
