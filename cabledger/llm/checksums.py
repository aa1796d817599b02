"""Checksum and format validators that filter out false-positive identifier matches."""

import ipaddress
import math
import re
from collections import Counter
from itertools import cycle


def extract_digits(candidate: str) -> str:
    """Remove all characters except ASCII digits."""
    return re.sub(r"[^0-9]+", "", candidate)


def passes_luhn(candidate: str, shortest: int, longest: int) -> bool:
    """Check that the digit count is in `[shortest, longest]` and the Luhn checksum is valid."""
    digits = extract_digits(candidate)
    if not shortest <= len(digits) <= longest:
        return False
    products = (
        int(digit) * weight for digit, weight in zip(reversed(digits), cycle((1, 2)))
    )
    return sum(product // 10 + product % 10 for product in products) % 10 == 0


def passes_mod_97(candidate: str) -> bool:
    """Check the length and mod-97 checksum of an IBAN."""
    iban = candidate.replace(" ", "")
    if not 15 <= len(iban) <= 34:
        return False
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def is_routing_number(candidate: str) -> bool:
    """Check the 3-7-1 checksum of a nine-digit US ABA routing number."""
    total = sum(
        int(digit) * weight for digit, weight in zip(candidate, cycle((3, 7, 1)))
    )
    return total > 0 and total % 10 == 0


def is_social_security_number(candidate: str) -> bool:
    """Check that an SSN's area, group and serial numbers are within the issued ranges."""
    area, group, serial = map(int, re.split("[ -]", candidate))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ipv4(candidate: str) -> bool:
    """Check that every octet is at most 255, ignoring leading zeros."""
    octets = (octet.lstrip("0") or "0" for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(candidate: str) -> bool:
    """Check for a valid IPv6 address with at least three explicit groups."""
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return False
    return sum(map(bool, candidate.split(":"))) >= 3


def is_phone_number(candidate: str) -> bool:
    """Check for the 8 to 15 digits expected in an international phone number."""
    return 8 <= len(extract_digits(candidate)) <= 15


def looks_random(candidate: str) -> bool:
    """Check for a mix of digits and non-digits with at least 3 bits of entropy per character."""
    probabilities = [count / len(candidate) for count in Counter(candidate).values()]
    has_mixed_chars = 0 < len(extract_digits(candidate)) < len(candidate)
    return has_mixed_chars and -sum(p * math.log2(p) for p in probabilities) >= 3
