"""Derive a client's IP address, location, browser, OS and device type from request headers."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring_index, trim, when

from clinimart.functions.names import ColumnLike, column
from clinimart.functions.text import first_substring_label, not_empty

LOOPBACK = "127.0.0.1"
LOCAL_ADDRESSES = ("", LOOPBACK, "localhost", "0.0.0.0")

# User agent substrings mapped to their console labels. Order matters: a user agent that contains
# several substrings gets the label of the first matching entry.
BROWSERS = {
    "Chrome": "Chrome",
    "Firefox": "Firefox",
    "Safari": "Safari",
    "Edge": "Edge",
}
OPERATING_SYSTEMS = {
    "Windows": "Windows",
    "Mac": "macOS",
    "Linux": "Linux",
    "Android": "Android",
    "iPhone": "iOS",
}
DEVICES = {"Mobile": "Mobile", "Android": "Mobile", "iPhone": "Mobile"}


def client_ip(
    forwarded_for: ColumnLike, real_ip: ColumnLike, peer_ip: ColumnLike
) -> Column:
    """Return the first forwarded IP, falling back to the real-IP header, peer IP, then loopback."""
    return (
        when(not_empty(forwarded_for), trim(substring_index(forwarded_for, ",", 1)))
        .when(not_empty(real_ip), column(real_ip))
        .otherwise(coalesce(column(peer_ip), lit(LOOPBACK)))
    )


def classify_location(ip_address: ColumnLike) -> Column:
    return when(column(ip_address).isin(*LOCAL_ADDRESSES), "本地").otherwise("未知地区")


def browser(user_agent: ColumnLike) -> Column:
    return _classify_user_agent(user_agent, BROWSERS, "Unknown")


def operating_system(user_agent: ColumnLike) -> Column:
    return _classify_user_agent(user_agent, OPERATING_SYSTEMS, "Unknown")


def device_type(user_agent: ColumnLike) -> Column:
    return _classify_user_agent(user_agent, DEVICES, "Desktop")


def _classify_user_agent(
    user_agent: ColumnLike, labels: dict[str, str], default_label: str
) -> Column:
    label = coalesce(first_substring_label(user_agent, labels), lit(default_label))
    return when(not_empty(user_agent), label).otherwise("unknown")
