"""Evaluate packets against rule arrays in the same row, avoiding the fan-out of a packet-to-rule join.

Subnet ACL rules (`acl`) are ordered and stateless: the lowest-numbered match applies, and the default is deny.
Security group rules (`group_rules`) are allow-only: any match allows the packet.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, get, lit, struct, transform

from opsframe.functions import ipv4

ANY_PROTOCOL = -1


@dataclass(frozen=True)
class Packet:
    """A packet relative to one interface. `port` is the destination port; `peer` is the remote IP as an integer."""

    inbound: Column
    protocol: Column
    port: Column
    peer: Column

    def reply(self, source_port: Column) -> "Packet":
        """Return the reply packet, with the direction reversed and `source_port` as its destination port."""
        return replace(self, inbound=~self.inbound, port=source_port)

    def matching_acl_rules(self, acl: Column) -> Column:
        """Return the matching ACL rules, lowest rule number first."""
        return F.filter(
            acl, lambda rule: self._fits(rule) & ipv4.holds(rule["block"], self.peer)
        )

    def deciding_acl_rule(self, acl: Column) -> Column:
        """Return the first matching ACL rule, or null if none matches."""
        return get(self.matching_acl_rules(acl), 0)

    def passes_acl(self, acl: Column) -> Column:
        """Return whether the ACL allows the packet to cross the subnet boundary."""
        return coalesce(self.deciding_acl_rule(acl)["allows"], lit(False))

    def offers(self, group_rules: Column) -> Column:
        """Return (`group_id`, `peer_group`) for candidate rules that match, or would if the peer is in `peer_group`."""

        def is_candidate(rule: Column) -> Column:
            return self._fits(rule) & (
                rule["peer_group"].isNotNull() | ipv4.holds(rule["block"], self.peer)
            )

        def to_candidate(rule: Column) -> Column:
            return struct(
                rule["group_id"].alias("group_id"),
                rule["peer_group"].alias("peer_group"),
            )

        return transform(F.filter(group_rules, is_candidate), to_candidate)

    def route(self, routes: Column) -> Column:
        """Return the route with the longest prefix match for the peer address, or null if none matches."""
        return get(
            F.filter(routes, lambda route: ipv4.holds(route["block"], self.peer)), 0
        )

    def _fits(self, rule: Column) -> Column:
        return (
            (rule["inbound"] == self.inbound)
            & self.port.between(rule["low"], rule["high"])
            & ((rule["protocol"] == self.protocol) | (rule["protocol"] == ANY_PROTOCOL))
        )


def first_allowing_group(candidates: Column, peer_groups: Column) -> Column:
    """Return the `group_id` of the first candidate rule that allows a peer in `peer_groups`, or null if none does."""

    def allows_peer(candidate: Column) -> Column:
        return candidate["peer_group"].isNull() | array_contains(
            peer_groups, candidate["peer_group"]
        )

    return get(F.filter(candidates, allows_peer), 0)["group_id"]
