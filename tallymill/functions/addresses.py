"""Extract hosts and ports from network trace addresses such as `10.0.0.9.80:`.

The three host extraction rules give different results for some addresses:

    address, protocol       by last dot   by protocol   by suffix
    1.2.3.4.80:   tcp       1.2.3.4       1.2.3.4       1.2.3.4
    1.2.3.4.http: tcp       1.2.3.4       1.2.3.4       1.2.3.4.http
    1.2.3.4:      ICMP      1.2.3         1.2.3.4       1.2.3
    fe80::1.546   UDP,      fe80::1       fe80::1       fe801
    gateway       tcp       null          null          gateway

Prefer `host_by_protocol` for traces with mixed protocols.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Protocols whose addresses end in a port, spelled exactly as they appear in traces.
TCP = "tcp"
UDP = "UDP,"


def has_port(protocol: Column) -> Column:
    """Return whether addresses of this protocol end in a port."""
    return protocol.isin(TCP, UDP)


def strip_trailing_colon(address: Column) -> Column:
    """Remove one trailing colon from the address, if present."""
    return F.when(
        address.endswith(":"), F.left(address, F.length(address) - 1)
    ).otherwise(address)


def host_by_last_dot(address: Column) -> Column:
    """Return the text before the last dot, or null if there is no dot."""
    host_length = F.length(address) - F.length(F.substring_index(address, ".", -1)) - 1
    return F.when(address.contains("."), F.left(address, host_length))


def host_by_protocol(address: Column, protocol: Column) -> Column:
    """Return the host, stripping the port only if the protocol has one; null if protocol is null."""
    return F.when(has_port(protocol), host_by_last_dot(address)).when(
        protocol.isNotNull(), strip_trailing_colon(address)
    )


def host_by_suffix(address: Column) -> Column:
    """Remove all colons and one trailing `.digits` suffix, regardless of protocol."""
    return F.regexp_replace(
        F.replace(address, F.lit(":"), F.lit("")), r"\.[0-9]+\z", ""
    )


def extract_port(address: Column) -> Column:
    """Return the text after the last dot, stripping one trailing colon; null if there is no dot."""
    return F.when(
        address.contains("."), strip_trailing_colon(F.substring_index(address, ".", -1))
    )


def is_ipv4(host: Column) -> Column:
    """Return whether the host is four dot-separated groups of one to three digits."""
    return host.rlike(r"\A[0-9]{1,3}(\.[0-9]{1,3}){3}\z")
