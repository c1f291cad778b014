"""PII formats and the rules to detect, validate, parse and reformat each one.

Every step is a Spark expression. ``read`` returns the digits to permute, each with a radix that
keeps the result valid, and ``write`` renders the permuted values in the original format.
"""

import calendar
import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    call_function,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    format_string,
    left,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substr,
    transform,
    try_to_timestamp,
    when,
    zip_with,
)

from tillroll.functions.arrays import bind, nested_literal, index_of
from tillroll.llm.feistel import digit


@dataclass(frozen=True)
class PiiFormat:
    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def interleave(segments: Column, replacements: Column) -> Column:
    """Rejoin the ``segments`` of a split text, inserting ``replacements`` at the split points."""
    return array_join(
        zip_with(segments, replacements, lambda seg, repl: concat_ws("", seg, repl)), ""
    )


def _matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _extract_numbers(text: Column, pattern: str = r"\d") -> Column:
    return _matches(text, pattern).cast("array<long>")


def _to_decimal_digits(values: Column) -> Column:
    return transform(values, lambda value: digit(value, 10))


def _replace_digits(text: Column, values: Column) -> Column:
    return interleave(split(text, r"\d"), values)


def _luhn_sum(digits: Column) -> Column:
    def apply_weight(value: Column, index: Column) -> Column:
        return when((index % 2 == 0) | (value == 9), value).otherwise(2 * value % 9)

    terms = transform(reverse(digits), apply_weight)
    return aggregate(terms, lit(0).cast("long"), lambda acc, term: acc + term)


def _write_card(text: Column, values: Column) -> Column:
    payload = concat(_extract_numbers(left(text, lit(1))), values)
    check_digit = pmod(-_luhn_sum(array_append(payload, lit(0).cast("long"))), 10)
    return _replace_digits(text, array_append(payload, check_digit))


# The first digit identifies the card network and is preserved; the Luhn check digit is recomputed.
CARD = PiiFormat(
    "card",
    r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    lambda text: _luhn_sum(_extract_numbers(text)) % 10 == 0,
    lambda text: _to_decimal_digits(_extract_numbers(text, r"(?<!^)\d(?!$)")),
    _write_card,
)


def _iban_remainder(prefix: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    return aggregate(_matches(concat(account, prefix), r"\w"), lit(0), update_remainder)


def _iban_account(text: Column) -> Column:
    return substr(text, lit(5))


def _write_iban(text: Column, values: Column) -> Column:
    country = left(text, lit(2))
    account = _replace_digits(_iban_account(text), values)
    check_digits = 98 - _iban_remainder(concat(country, lit("00")), account)
    return format_string("%s%02d%s", country, check_digits, account)


IBAN = PiiFormat(
    "iban",
    r"[A-Z]{2}(?!0[01]|99)\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
    lambda text: _iban_remainder(left(text, lit(4)), _iban_account(text)) == 1,
    lambda text: _to_decimal_digits(_extract_numbers(_iban_account(text))),
    _write_iban,
)

# SSN area numbers are 001-899, excluding this one. Group and serial numbers are never all zeros.
_UNUSED_AREA = 666


def _read_ssn(text: Column) -> Column:
    area, group, serial = (_extract_numbers(text, r"\d+")[part] for part in range(3))
    area_rank = area - (area > _UNUSED_AREA).cast("long")
    return array(
        digit(area_rank - 1, 898), digit(group - 1, 99), digit(serial - 1, 9999)
    )


def _write_ssn(text: Column, values: Column) -> Column:
    area = values[0] + 1 + (values[0] + 1 >= _UNUSED_AREA).cast("long")
    return format_string("%03d-%02d-%04d", area, values[1] + 1, values[2] + 1)


SOCIAL_SECURITY = PiiFormat(
    "ssn",
    r"\d{3}-\d\d-\d{4}",
    lambda text: ~text.rlike(f"^(000|{_UNUSED_AREA}|9)|-00-|-0000"),
    _read_ssn,
    _write_ssn,
)

# Matches the full country code if a separator follows, otherwise its first digit (the world zone).
_COUNTRY_CODE = r"^\+(?:\d{1,3}(?=\D)|\d)"


def _subscriber_number(text: Column) -> Column:
    return regexp_replace(text, _COUNTRY_CODE, "")


def _write_phone(text: Column, values: Column) -> Column:
    return concat(
        regexp_extract(text, _COUNTRY_CODE, 0),
        _replace_digits(_subscriber_number(text), values),
    )


PHONE = PiiFormat(
    "phone",
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|\+1(?:[ .-]?\d){10}|\+[2-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}(?![-/]\d)",
    lambda text: regexp_count(text, lit(r"\(")) == regexp_count(text, lit(r"\)")),
    lambda text: _to_decimal_digits(_extract_numbers(_subscriber_number(text))),
    _write_phone,
)


def _octet_bound(num_digits: Column) -> Column:
    """Return the exclusive upper bound for an octet with ``num_digits`` digits."""
    return lit([0, 10, 100, 256])[num_digits]


def _read_ip_address(text: Column) -> Column:
    def encode_octet(octet: Column) -> Column:
        lower_bound = _octet_bound(length(octet) - 1)
        return digit(
            octet.cast("long") - lower_bound, _octet_bound(length(octet)) - lower_bound
        )

    return transform(split(text, r"\."), encode_octet)


def _write_ip_address(text: Column, values: Column) -> Column:
    def decode_octet(original: Column, value: Column) -> Column:
        return (_octet_bound(length(original) - 1) + value).cast("string")

    return array_join(zip_with(split(text, r"\."), values, decode_octet), ".")


# Each octet keeps its number of digits.
IP_ADDRESS = PiiFormat(
    "ip_address",
    r"\d{1,3}(?:\.\d{1,3}){3}",
    lambda text: (array_max(_extract_numbers(text, r"\d+")) <= 255)
    & ~text.rlike(r"\b0\d"),
    _read_ip_address,
    _write_ip_address,
)

# The years 1900 to 2099 have 17 * 4297 days, so two mixed-radix digits cover the range exactly.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_MONTH = "(?:{})".format("|".join(calendar.month_name[1:]))
# The first matching format is used, so dates with a single-digit day or month are not zero-padded.
_DATE_LAYOUTS = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    r"\d{4}/\d\d/\d\d": "yyyy/MM/dd",
    r"(?:1[3-9]|[23]\d)/\d\d/\d{4}": "dd/MM/yyyy",
    r"\d\d/\d\d/\d{4}": "MM/dd/yyyy",
    r"\d\d?/\d\d?/\d{4}": "M/d/yyyy",
    r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy",
    r"\d\d?\.\d\d?\.\d{4}": "d.M.yyyy",
    rf"{_MONTH} \d\d?, \d{{4}}": "MMMM d, yyyy",
    rf"\d\d? {_MONTH} \d{{4}}": "d MMMM yyyy",
}


def _date_layout(text: Column) -> Column:
    return coalesce(
        *(
            when(text.rlike(f"^{pattern}$"), fmt)
            for pattern, fmt in _DATE_LAYOUTS.items()
        )
    )


def _day_number(text: Column) -> Column:
    parsed_date = try_to_timestamp(text, _date_layout(text)).cast("date")
    return datediff(parsed_date, lit(_FIRST_DAY))


def _read_date(text: Column) -> Column:
    high_radix, low_radix = _DAY_RADICES
    return bind(
        _day_number(text),
        lambda day: array(
            digit(day / low_radix, high_radix), digit(day % low_radix, low_radix)
        ),
    )


def _write_date(text: Column, values: Column) -> Column:
    new_date = date_add(
        lit(_FIRST_DAY), (values[0] * _DAY_RADICES[1] + values[1]).cast("int")
    )
    return call_function("date_format", new_date, _date_layout(text))


DATE = PiiFormat(
    "date",
    "|".join(_DATE_LAYOUTS),
    lambda text: _day_number(text).between(0, _DAY_RADICES[0] * _DAY_RADICES[1] - 1),
    _read_date,
    _write_date,
)

# Each character of an email's local part stays in its alphabet. A letter's value ignores case.
_ACCENTED = "".join(chr(code) for code in range(0xE0, 0xFF) if chr(code).isalpha())
_ALPHABETS = [
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    _ACCENTED,
    _ACCENTED.upper(),
]
_MAILBOX_SYMBOL = f"[{''.join(_ALPHABETS)}](?=.*@)"


def _find_alphabet(char: Column) -> Column:
    return F.filter(
        nested_literal(_ALPHABETS, "array<string>"),
        lambda alphabet: alphabet.contains(char),
    )[0]


def _read_mailbox(text: Column) -> Column:
    def encode_char(char: Column) -> Column:
        alphabet = _find_alphabet(char)
        return digit(index_of(split(alphabet, ""), char), length(alphabet))

    return transform(_matches(text, _MAILBOX_SYMBOL), encode_char)


def _write_mailbox(text: Column, values: Column) -> Column:
    def decode_char(original: Column, value: Column) -> Column:
        return substr(_find_alphabet(original), (value + 1).cast("int"), lit(1))

    chars = zip_with(_matches(text, _MAILBOX_SYMBOL), values, decode_char)
    return interleave(split(text, _MAILBOX_SYMBOL), chars)


# The domain is preserved.
EMAIL = PiiFormat(
    "email",
    r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
    lambda text: length(text) <= 254,
    _read_mailbox,
    _write_mailbox,
)

# In priority order: if several formats match at the same position, the first is used.
PII_FORMATS = EMAIL, IBAN, CARD, SOCIAL_SECURITY, DATE, IP_ADDRESS, PHONE
