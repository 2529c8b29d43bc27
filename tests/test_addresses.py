"""Kinds of address against Python's own parser. The addresses are made up for the test."""

import ipaddress
import random

from pyspark.sql import functions as F

from logmill.functions.addresses import classify_ip_address
from tests.builders import make_df

PRIVATE_NETWORKS = [
    ipaddress.ip_network(net)
    for net in ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")
]
VALID_ADDRESSES = [
    *("10.0.0.1", "172.16.255.9", "172.32.0.1", "192.168.1.25", "203.0.113.249"),
    *(
        "::",
        "2001:db8::1",
        "2001:DB8:0:1:2:3:4:ffff",
        "1:2:3:4:5:6::7",
        "::ffff:192.0.2.1",
    ),
]


def classify_address(text: str | None) -> str:
    if not (text or "").strip(" "):
        return "missing"
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return "malformed"
    is_private = any(address in network for network in PRIVATE_NETWORKS)
    return "private_ipv4" if is_private else f"ipv{address.version}"


def test_classifies_valid_and_fuzzed_addresses(spark):
    rng = random.Random(11)
    texts = {None, "", "  ", *VALID_ADDRESSES}
    for text in VALID_ADDRESSES * 200:
        position = rng.randrange(len(text) + 1)
        fragment = rng.choice(["", *"016ag:. \n", ":1"])
        texts.add(text[:position] + fragment + text[position + rng.randrange(2) :])
    classified_df = make_df(spark, zip(texts), "text string").select(
        "text", classify_ip_address(F.col("text"))
    )
    assert dict(classified_df.collect()) == {
        text: classify_address(text) for text in texts
    }
