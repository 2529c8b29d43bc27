"""Classify IP addresses and extract their network prefixes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logmill.functions.text import is_blank

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_IPV4 = rf"({_OCTET}\.){{3}}{_OCTET}"
_PRIVATE_IPV4 = r"\A(10|172\.(1[6-9]|2[0-9]|3[01])|192\.168)\."
_HEXTET = "[0-9A-Fa-f]{1,4}"
_HEXTETS = f"{_HEXTET}(:{_HEXTET}){{0,7}}"


def classify_ip_address(address: Column) -> Column:
    """Classify as ``missing``, ``private_ipv4`` (RFC 1918), ``ipv4``, ``ipv6`` or ``malformed``."""
    ipv4_type = F.when(address.rlike(_PRIVATE_IPV4), "private_ipv4").otherwise("ipv4")
    return (
        F.when(address.isNull() | is_blank(address), "missing")
        .when(address.rlike(rf"\A{_IPV4}\z"), ipv4_type)
        .when(_is_ipv6(address), "ipv6")
        .otherwise("malformed")
    )


def network_prefix(address: Column) -> Column:
    """Return the /24 prefix for IPv4, the /48 prefix for hex-only IPv6, or null otherwise."""
    head, tail = (F.substring_index(address, "::", side) for side in (1, -1))
    zeros = F.repeat(F.lit(":0:"), 8 - F.regexp_count(address, F.lit(_HEXTET)))
    hextets = F.regexp_extract_all(
        F.lower(F.concat(head, zeros, tail)), F.lit(f"0*({_HEXTET})")
    )
    return F.when(
        address.rlike(rf"\A{_IPV4}\z"), F.regexp_replace(address, r"[0-9]+\z", "0/24")
    ).when(
        _is_ipv6(address) & ~address.contains("."),
        F.concat(F.array_join(F.slice(hextets, 1, 3), ":"), F.lit("::/48")),
    )


def _is_ipv6(address: Column) -> Column:
    """Check for eight hextets, or fewer with one ``::``. A trailing IPv4 address counts as two."""
    normalized = F.regexp_replace(address, rf":{_IPV4}\z", ":0:0")
    hextet_count = F.regexp_count(normalized, F.lit(_HEXTET))
    is_full_form = normalized.rlike(rf"\A{_HEXTETS}\z") & (hextet_count == 8)
    is_compressed = normalized.rlike(rf"\A({_HEXTETS})?::({_HEXTETS})?\z") & (
        hextet_count < 8
    )
    return is_full_form | is_compressed
