"""PII formats: detection patterns, validation and format-preserving encryption.

Each ``rewrite`` returns a valid value in the same format, or null if the input is invalid.
Punctuation is not permuted, so different notations of a number or date map to the same new value.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from tillcast.llm.arrays import interleave, let
from tillcast.llm.feistel import FeistelCipher

# Dates are permuted among the 17 * 4297 days of the years 1900 to 2099.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
_YEAR = r"(?:19|20)\d\d"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_CREDENTIAL_LABEL = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)(?: ?= ?["']?|["']?: ?["'])"""
)


@dataclass(frozen=True)
class PiiFormat:
    kind: str
    pattern: str
    rewrite: Callable[[FeistelCipher, Column], Column]


def _rewrite_card_number(
    cipher: FeistelCipher, value: Column, validated: bool = True
) -> Column:
    """Encrypt a card number, preserving its network digit and, via the check digit, its Luhn remainder."""

    def luhn_sum(digits: Column) -> Column:
        weighted = transform(
            reverse(_split_to_ints(digits)), lambda d, i: d * (1 + i % 2)
        )
        return aggregate(
            weighted, lit(0), lambda acc, d: acc + d - 9 * (d > 9).cast("int")
        )

    def rewrite(digits: Column) -> Column:
        payload = _permute_alphanumeric(
            cipher, left(digits, length(digits) - 1), "card", n_kept=1
        )
        remainder = luhn_sum(digits) % 10
        rewritten = let(
            payload,
            lambda p: concat(p, pmod(remainder - luhn_sum(concat(p, lit("0"))), 10)),
        )
        return when(remainder == 0, rewritten) if validated else rewritten

    return _rewrite_preserving_layout(value, "0-9", rewrite)


def _rewrite_iban(cipher: FeistelCipher, value: Column) -> Column:
    """Encrypt an IBAN, preserving the country code and recomputing the ISO 7064 check digits."""

    def with_check_digits(country: Column, account: Column) -> Column:
        chars = split(concat(account, country, lit("00")), "")
        codes = transform(chars, lambda char: conv(char, 36, 10).cast("int"))
        remainder = aggregate(
            codes,
            lit(0),
            lambda acc, code: (acc * when(code > 9, 100).otherwise(10) + code) % 97,
        )
        return concat(country, format_string("%02d", 98 - remainder), account)

    def rewrite(iban: Column) -> Column:
        country = substring(iban, 1, 2)
        account = substr(iban, lit(5))
        rewritten = let(
            _permute_alphanumeric(cipher, account, "iban"),
            partial(with_check_digits, country),
        )
        return when(with_check_digits(country, account) == iban, rewritten)

    return _rewrite_preserving_layout(value, "0-9A-Z", rewrite)


def _rewrite_ssn(cipher: FeistelCipher, value: Column) -> Column:
    """Encrypt an SSN within the valid range: no part is zero, and the area is not 666 or above 899."""
    area, group, serial = (_split_to_ints(value, "-")[i] for i in range(3))
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid,
        let(cipher.permute(digits, lit([898, 99, 9999]), lit("ssn")), format_ssn),
    )


def _rewrite_north_american_phone(cipher: FeistelCipher, value: Column) -> Column:
    """Encrypt a phone number, preserving whether its area code and exchange are each valid (>= 200)."""

    def rewrite(digits: Column) -> Column:
        *codes, line = (
            substring(digits, *span).cast("int")
            for span in ((-10, 3), (-7, 3), (-4, 4))
        )
        lower_bounds = [when(code >= 200, 200).otherwise(0) for code in codes]
        radices = [when(code >= 200, 800).otherwise(200) for code in codes]
        parts = array(codes[0] - lower_bounds[0], codes[1] - lower_bounds[1], line)
        prefix = left(digits, length(digits) - 10)
        return let(
            cipher.permute(parts, array(*radices, lit(10_000)), lit("phone")),
            lambda permuted: format_string(
                "%s%03d%03d%04d",
                prefix,
                permuted[0] + lower_bounds[0],
                permuted[1] + lower_bounds[1],
                permuted[2],
            ),
        )

    return _rewrite_preserving_layout(value, "0-9", rewrite)


def _rewrite_international_phone(cipher: FeistelCipher, value: Column) -> Column:
    """Encrypt a phone number, preserving the first two digits, which identify the country or region."""
    return _rewrite_preserving_layout(
        value,
        "0-9",
        lambda digits: _permute_alphanumeric(cipher, digits, "phone", n_kept=2),
    )


def _rewrite_ip_address(cipher: FeistelCipher, value: Column) -> Column:
    """Encrypt an IPv4 address, preserving the number of digits in each octet."""
    widths = transform(split(value, r"\."), lambda octet: length(octet) - 1)
    lower_bounds = transform(widths, lambda width: lit([0, 10, 100])[width])
    radices = transform(widths, lambda width: lit([10, 90, 156])[width])
    digits = zip_with(
        _split_to_ints(value, r"\."), lower_bounds, lambda octet, low: octet - low
    )
    permuted = cipher.permute(digits, radices, lit("ip"))
    octets = zip_with(
        permuted, lower_bounds, lambda digit, low: (digit + low).cast("string")
    )
    return array_join(octets, ".")


def _rewrite_date(layout: str, cipher: FeistelCipher, value: Column) -> Column:
    """Encrypt a date. ``layout`` is the order of ``y``, ``m`` and ``d``, followed by the separator."""
    order, separator = layout[:3], layout[3]
    year, month, day = (
        _split_to_ints(value, r"\D")[order.index(field)] for field in "ymd"
    )
    first_day = lit(_FIRST_DAY).cast("date")
    minor_radix = _DAY_RADICES[1]
    parsed = concat_ws("-", year, month, day).try_cast("date")

    def format_date(permuted: Column) -> Column:
        date = date_add(
            first_day, (permuted[0] * minor_radix + permuted[1]).cast("int")
        )
        fields = split(date.cast("string"), "-")
        return concat_ws(separator, *[fields["ymd".index(field)] for field in order])

    def rewrite(days: Column) -> Column:
        digits = array(floor(days / minor_radix), days % minor_radix)
        permuted = cipher.permute(digits, lit(list(_DAY_RADICES)), lit("date"))
        return when(days.isNotNull(), let(permuted, format_date))

    return let(datediff(parsed, first_day), rewrite)


def _rewrite_email(cipher: FeistelCipher, value: Column) -> Column:
    """Encrypt the local part of an email address, preserving the domain."""
    local_part, domain = (substring_index(value, "@", side) for side in (1, -1))
    permuted = _rewrite_preserving_layout(
        local_part,
        "0-9A-Za-z",
        lambda s: _permute_alphanumeric(cipher, s, lower(domain)),
    )
    return concat(permuted, lit("@"), domain)


def _rewrite_credential(label: str, cipher: FeistelCipher, value: Column) -> Column:
    """Encrypt a credential, preserving the prefix that matches ``label``."""
    prefix = regexp_extract(value, f"^{label}", 0)
    secret = substr(value, length(prefix) + 1)
    permuted = _rewrite_preserving_layout(
        secret, "0-9A-Za-z", lambda s: _permute_alphanumeric(cipher, s, "credential")
    )
    return concat(prefix, permuted)


def _rewrite_preserving_layout(
    value: Column, char_class: str, rewrite: Callable[[Column], Column]
) -> Column:
    """Rewrite the characters matching ``char_class`` as one string, then restore the separators."""
    stripped = regexp_replace(value, f"[^{char_class}]", "")
    separators = split(value, f"[{char_class}]")
    return interleave(
        separators, split(let(stripped, lambda s: when(s != "", rewrite(s))), "")
    )


def _permute_alphanumeric(
    cipher: FeistelCipher, text: Column, tweak: Column | str, n_kept: int = 0
) -> Column:
    """Permute ASCII characters within their class: digits, uppercase or lowercase letters."""
    prefix = substring(text, 1, n_kept)

    def base_code(code: Column) -> Column:
        letter_base = when(code >= ord("a"), ord("a")).when(code >= ord("A"), ord("A"))
        return letter_base.otherwise(ord("0"))

    def permute_codes(codes: Column) -> Column:
        digits = transform(codes, lambda code: code - base_code(code))
        radices = transform(
            codes, lambda code: when(code <= ord("9"), 10).otherwise(26)
        )
        permuted = cipher.permute(digits, radices, concat(lit(tweak), prefix))
        return array_join(
            zip_with(codes, permuted, lambda code, d: F.char(base_code(code) + d)), ""
        )

    suffix_chars = split(substr(text, lit(n_kept + 1)), "")
    return concat(
        prefix, let(transform(suffix_chars, lambda char: F.ascii(char)), permute_codes)
    )


def _split_to_ints(value: Column, separator: str = "") -> Column:
    return split(value, separator).cast("array<int>")


def _north_american_pattern(code: str) -> str:
    delimited = rf"(?:\+?1[ .-]?)?(?:\({code}\) ?|{code}[ .-]){code}[ .-]"
    return rf"(?:{delimited}|\+1 ?{code}{code})\d{{4}}"


def standard_formats(day_first: bool = False) -> list[PiiFormat]:
    """Return the built-in formats in priority order. ``day_first`` parses 01/02/2003 as dd/MM/yyyy."""
    return [
        PiiFormat(
            "email",
            r"[\w\p{L}.%+-]{1,64}+@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
            _rewrite_email,
        ),
        PiiFormat(
            "card",
            r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
            _rewrite_card_number,
        ),
        PiiFormat(
            "iban",
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d[A-Z\d]{0,2})?)",
            _rewrite_iban,
        ),
        PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _rewrite_ssn),
        PiiFormat(
            "phone",
            _north_american_pattern(r"[2-9]\d\d"),
            _rewrite_north_american_phone,
        ),
        PiiFormat("phone", r"\+[2-9](?:[ -]?\d){7,14}", _rewrite_international_phone),
        PiiFormat(
            "ip", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)", _rewrite_ip_address
        ),
        PiiFormat("date", rf"{_YEAR}-\d\d-\d\d", partial(_rewrite_date, "ymd-")),
        PiiFormat("date", rf"\d\d\.\d\d\.{_YEAR}", partial(_rewrite_date, "dmy.")),
        PiiFormat(
            "date",
            rf"\d\d/\d\d/{_YEAR}",
            partial(_rewrite_date, "dmy/" if day_first else "mdy/"),
        ),
        PiiFormat(
            "credential", r"AKIA[A-Z\d]{16}", partial(_rewrite_credential, "AKIA")
        ),
        PiiFormat(
            "credential",
            _CREDENTIAL_LABEL + r"[\w!#$%*+./@^~-]{5,}\w",
            partial(_rewrite_credential, _CREDENTIAL_LABEL),
        ),
    ]


def mistyped_formats() -> list[PiiFormat]:
    """Return formats for invalid card and phone numbers, whose pseudonyms are invalid in the same way.

    A number with one wrong digit is still sensitive. List these after the standard formats.
    """
    sixteen_digits = r"\d{16}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}"
    return [
        PiiFormat(
            "mistyped card",
            sixteen_digits,
            partial(_rewrite_card_number, validated=False),
        ),
        PiiFormat(
            "mistyped phone",
            _north_american_pattern(r"\d{3}"),
            _rewrite_north_american_phone,
        ),
    ]
