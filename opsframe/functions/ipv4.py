"""Validation and integer arithmetic for IPv4 addresses and CIDR blocks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    expr,
    lit,
    shiftleft,
    shiftright,
    struct,
    substring_index,
    when,
)

from opsframe.functions.columns import ColumnOrName, as_column
from opsframe.functions.text import fullmatch_regex

ADDRESS_BITS = 32

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_ADDRESS = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_PREFIX = "(?:3[0-2]|[12]?[0-9])"
_OCTET_SHIFTS = (24, 16, 8, 0)


def is_address(text: ColumnOrName) -> Column:
    """Return whether the text is a dotted-decimal IPv4 address with no leading zeros or whitespace."""
    return fullmatch_regex(text, _ADDRESS)


def is_cidr(text: ColumnOrName) -> Column:
    """Return whether the text is in CIDR notation with a prefix length from 0 to 32."""
    return fullmatch_regex(text, f"{_ADDRESS}/{_PREFIX}")


def to_cidr(text: ColumnOrName) -> Column:
    """Normalize to CIDR notation: keep valid blocks, append /32 to bare addresses and return null otherwise."""
    return when(is_cidr(text), as_column(text)).when(
        is_address(text), concat(text, lit("/32"))
    )


def address_to_int(address: ColumnOrName) -> Column:
    """Convert a valid IPv4 address to its unsigned 32-bit integer value."""
    octets = (
        substring_index(substring_index(address, ".", position), ".", -1)
        for position in (1, 2, 3, 4)
    )
    return sum(
        shiftleft(octet.try_cast("long"), shift)
        for octet, shift in zip(octets, _OCTET_SHIFTS, strict=True)
    )


def try_address_to_int(text: ColumnOrName) -> Column:
    """Convert an IPv4 address to an integer, returning null for invalid input."""
    return when(is_address(text), address_to_int(text))


def int_to_address(ip_int: Column) -> Column:
    """Convert an integer address to dotted-decimal notation."""
    return concat_ws(
        ".",
        *(
            shiftright(ip_int, shift).bitwiseAND(255).cast("string")
            for shift in _OCTET_SHIFTS
        ),
    )


def prefix_length(cidr: ColumnOrName) -> Column:
    """Return the prefix length of a CIDR block."""
    return substring_index(cidr, "/", -1).try_cast("int")


def block_size(prefix: Column) -> Column:
    """Return the number of addresses in a block with the given prefix length."""
    return call_function("shiftleft", expr("1L"), ADDRESS_BITS - prefix)


def network_address(ip_int: Column, size: Column) -> Column:
    """Return the network address of the aligned block of `size` addresses that contains `ip_int`."""
    return ip_int.bitwiseAND(-size)


def block(cidr: ColumnOrName) -> Column:
    """Parse a valid CIDR block into `struct<start, size>`, clearing any host bits."""
    size = block_size(prefix_length(cidr))
    start = network_address(address_to_int(substring_index(cidr, "/", 1)), size)
    return struct(start.alias("start"), size.alias("size"))


def holds(network: Column, ip_int: Column) -> Column:
    """Return whether a `block` struct contains `ip_int`. The network and broadcast addresses are included."""
    return network_address(ip_int, network["size"]) == network["start"]


def blocks_overlap(left: Column, right: Column) -> Column:
    """Return whether two `block` structs overlap. Overlapping CIDR blocks nest, so one contains the other's start."""
    return holds(left, right["start"]) | holds(right, left["start"])


def cidr_subnet(cidr: ColumnOrName, extra_bits: int, subnet_index: Column) -> Column:
    """Split `cidr` into 2^extra_bits equal subnets and return the CIDR at `subnet_index`, or null if out of range."""
    prefix = prefix_length(cidr) + extra_bits
    start = block(cidr)["start"] + subnet_index * block_size(prefix)
    is_valid = subnet_index.between(0, 2**extra_bits - 1) & (prefix <= ADDRESS_BITS)
    return when(is_valid, concat_ws("/", int_to_address(start), prefix.cast("string")))
