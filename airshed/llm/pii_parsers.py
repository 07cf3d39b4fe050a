"""Parsers that expand an anchor match into a PII span and validate it.

Each parser takes the text, the anchor's start and end offsets, and ``min_start``, the earliest
offset at which the span may begin.
"""

import re
import string
from typing import NamedTuple

_EMAIL_LOCAL_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_OBFUSCATED_DOMAIN = re.compile(
    r"(?i) ?[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)+", re.ASCII
)
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_CARD_LAYOUT = re.compile(
    r"(?:[2-6][0-9]{13,18}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])"
)
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_CREDENTIALS = re.compile(r"[^\s/@<>:]++(?::[^\s/@<>]++)?(?=@\w)")

# Optional text between a keyword and its value, as in "Account no.: 123".
_KEYWORD_SUFFIX = r"(?i:\.?(?: ?(?:number|no|nr|id)\b\.?)?(?: is)?)[ :#=]{0,4}"
_ACCOUNT = re.compile(_KEYWORD_SUFFIX + r"([A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,19})(?!\w)")
_SOCIAL_SECURITY = re.compile(
    _KEYWORD_SUFFIX + r"(([0-9]{3})[ -]?([0-9]{2})[ -]?([0-9]{4}))(?!\w)"
)
_LOCAL_PHONE = re.compile(_KEYWORD_SUFFIX + r"(\(?[0-9][ ().0-9-]{5,20}[0-9])(?!\w)")
_IBAN = re.compile(_KEYWORD_SUFFIX + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_MIN_IBAN_LENGTH = 15

_HOUSE_AND_STREET = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w.'-]*|[0-9]+[a-z]{2})){1,4}\Z"
)
_TOWN_AND_POSTCODE = re.compile(
    r"\.?,(?: [A-Z][a-z]+){1,3}, [A-Z]{2} [0-9]{5}(?:-[0-9]{4})?\b"
)
_MAX_STREET_LENGTH = 80


class ParseResult(NamedTuple):
    """The range a parser consumed. The parser does not rescan it, even if validation failed."""

    start: int
    end: int
    is_valid: bool = True


def email(text: str, start: int, end: int, min_start: int) -> ParseResult | None:
    """Parse an email address around an at-sign. The domain must contain a dot."""
    return _parse_email_span(text, start, _DOMAIN.match(text, end), min_start)


def masked_email(text: str, start: int, end: int, min_start: int) -> ParseResult | None:
    """Parse an obfuscated email address such as ``ann [at] example [dot] org``."""
    local_part_end = start - text.endswith(" ", 0, start)
    return _parse_email_span(
        text, local_part_end, _OBFUSCATED_DOMAIN.match(text, end), min_start
    )


def url_login(text: str, start: int, end: int, min_start: int) -> ParseResult | None:
    """Parse the username and optional password between a URL's ``://`` and its host."""
    match = _URL_CREDENTIALS.match(text, end)
    return match and ParseResult(*match.span())


def ip_address(text: str, start: int, end: int, min_start: int) -> ParseResult | None:
    """Parse an IPv4 address from its first digit and check that each octet is at most 255."""
    match = _match_at_number_start(_DOTTED_QUAD, text, start)
    if not match:
        return None
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return ParseResult(
        *match.span(), all((len(octet), octet) <= (3, "255") for octet in octets)
    )


def card(text: str, start: int, end: int, min_start: int) -> ParseResult | None:
    """Parse an entire digit run as a card number: 14 to 19 digits that pass the Luhn check."""
    match = _match_at_number_start(_DIGIT_RUN, text, start)
    return match and ParseResult(*match.span(), _is_card_number(match[0]))


def card_among_numbers(
    text: str, start: int, end: int, min_start: int
) -> ParseResult | None:
    """Parse a card number in a standard format, even next to an expiry date or other number."""
    match = _match_at_number_start(_CARD_LAYOUT, text, start)
    return ParseResult(*match.span()) if match and _is_card_number(match[0]) else None


def international_phone(
    text: str, start: int, end: int, min_start: int
) -> ParseResult | None:
    """Parse a phone number with a leading plus sign, 10 to 15 digits and optional separators."""
    match = _INTERNATIONAL_PHONE.match(text, start)
    return match and ParseResult(
        *match.span(), 10 <= len(_extract_digits(match[0])) <= 15
    )


def local_phone(text: str, start: int, end: int, min_start: int) -> ParseResult | None:
    """Parse a phone number of 7 to 15 digits with no country code, after a keyword or ``tel:``."""
    match = _match_after_keyword(_LOCAL_PHONE, text, start, end)
    return match and ParseResult(
        *match.span(1), 7 <= len(_extract_digits(match[1])) <= 15
    )


def account(text: str, start: int, end: int, min_start: int) -> ParseResult | None:
    """Parse an account number after a keyword: an optional uppercase prefix and 6 to 20 digits."""
    match = _match_after_keyword(_ACCOUNT, text, start, end)
    return match and ParseResult(*match.span(1))


def social_security(
    text: str, start: int, end: int, min_start: int
) -> ParseResult | None:
    """Parse a US Social Security number after a keyword and validate its area, group and serial."""
    match = _match_after_keyword(_SOCIAL_SECURITY, text, start, end)
    if not match:
        return None
    area, group, serial = map(int, match.group(2, 3, 4))
    return ParseResult(
        *match.span(1), 0 < area < 900 and area != 666 and group > 0 and serial > 0
    )


def iban(text: str, start: int, end: int, min_start: int) -> ParseResult | None:
    """Parse an IBAN after a keyword.

    The match may include unrelated uppercase text, so trailing groups are dropped until the
    mod-97 check passes.
    """
    match = _match_after_keyword(_IBAN, text, start, end)
    candidate = match[1] if match else ""
    while len(compact := candidate.replace(" ", "")) >= _MIN_IBAN_LENGTH:
        if (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        ):
            return ParseResult(match.start(1), match.start(1) + len(candidate))
        candidate = candidate.rpartition(" ")[0]
    return None


def street_address(
    text: str, start: int, end: int, min_start: int
) -> ParseResult | None:
    """Parse an address around a street suffix, from the house number to any town and postcode."""
    if text[end : end + 1].isalnum():
        return None
    street = _HOUSE_AND_STREET.search(
        text, max(min_start, start - _MAX_STREET_LENGTH), start
    )
    town = _TOWN_AND_POSTCODE.match(text, end)
    return street and ParseResult(street.start(), town.end() if town else end)


def _parse_email_span(
    text: str, local_part_end: int, domain: re.Match | None, min_start: int
) -> ParseResult | None:
    start = local_part_end
    while domain and start > min_start and text[start - 1] in _EMAIL_LOCAL_CHARACTERS:
        start -= 1
    return ParseResult(start, domain.end()) if start < local_part_end else None


def _match_at_number_start(
    pattern: re.Pattern, text: str, start: int
) -> re.Match | None:
    return (
        None
        if start and text[start - 1] in string.digits
        else pattern.match(text, start)
    )


def _match_after_keyword(
    pattern: re.Pattern, text: str, start: int, end: int
) -> re.Match | None:
    """Match ``pattern`` after a keyword, provided the keyword starts at a word boundary."""
    return None if start and text[start - 1].isalnum() else pattern.match(text, end)


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in string.digits]


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
