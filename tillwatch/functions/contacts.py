"""Normalize and validate Indian mobile numbers and email addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, regexp_replace, substring, trim, when

# Mobile number format: an optional country code or trunk prefix, then ten digits starting with 6-9.
COUNTRY_CODE = "91"
TRUNK_PREFIX = "0"
PHONE_DIGITS = 10
MOBILE_FIRST_DIGITS = ("6", "7", "8", "9")

# Email format: local part, domain and top-level domain, allowing Unicode word characters.
_WORD_CHARS = r"\p{L}\p{Nd}_"
EMAIL_PATTERN = rf"\A[{_WORD_CHARS}.-]+@[{_WORD_CHARS}.-]+\.[{_WORD_CHARS}]+\z"


def extract_national_digits(raw_phone: Column) -> Column:
    """Extract a phone number's digits without the country code or trunk prefix.

    The prefix is detected from the untrimmed text alone, so an unprefixed ten-digit number starting
    with the country code ends up too short. After a prefix, extra digits such as an extension are truncated.
    """
    has_country_code = raw_phone.startswith(COUNTRY_CODE) | raw_phone.startswith(
        f"+{COUNTRY_CODE}"
    )
    digits = regexp_replace(raw_phone, "[^0-9]+", "")
    return (
        when(has_country_code, substring(digits, len(COUNTRY_CODE) + 1, PHONE_DIGITS))
        .when(
            raw_phone.startswith(TRUNK_PREFIX),
            substring(digits, len(TRUNK_PREFIX) + 1, PHONE_DIGITS),
        )
        .otherwise(digits)
    )


def validate_phone_length(national_digits: Column) -> Column:
    """Return the output of `extract_national_digits` if it has exactly ten digits, otherwise null."""
    return when(length(national_digits) == PHONE_DIGITS, national_digits)


def is_mobile(phone: Column) -> Column:
    """Check whether a normalized phone number is a mobile number. Never returns null."""
    return substring(phone, 1, 1).isin(*MOBILE_FIRST_DIGITS).eqNullSafe(True)


def normalize_email(raw_email: Column) -> Column:
    """Lowercase an email and trim spaces. Tabs and line breaks are preserved and make the email invalid."""
    return lower(trim(raw_email))


def is_valid_email(email: Column) -> Column:
    """Check whether a normalized email has a valid format. Never returns null."""
    return email.rlike(EMAIL_PATTERN).eqNullSafe(True)
