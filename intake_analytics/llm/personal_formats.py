"""Personal data formats: strict rules, high-recall candidate patterns and feature extraction.

Lookbehinds and possessive quantifiers keep matching time linear in the length of the text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    exists,
    forall,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

KINDS = ("email", "ip", "card", "phone", "ssn")


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum, which is a multiple of ten for a valid card number."""

    def apply_weight(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = regexp_extract_all(reverse(digits), lit("[0-9]"), 0)
    return aggregate(
        transform(reversed_digits, apply_weight), lit(0), lambda acc, x: acc + x
    )


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    digits = extract_digits(value)
    return length(digits).between(12, 19) & (luhn_sum(digits) % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_CHAR = "[A-Za-z0-9-]"

# A (pattern, validator) pair per kind. Valid matches are personal data regardless of model score.
RULES = {
    "email": (
        rf"(?:(?<!{_LOCAL_PART_CHAR})|\G){_LOCAL_PART_CHAR}++@{_DOMAIN_CHAR}++(?:\.{_DOMAIN_CHAR}++)++",
        lambda _: lit(True),
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": ("[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
}

_AT = r"(?: ?@ ?| ?[\[({](?:at|AT)[\])}] ?| (?:at|AT) )"
_DOT = r"(?:\.| ?[\[({](?:\.|dot|DOT)[\])}] ?| (?:dot|DOT) )"

# High-recall patterns with many false positives. Matches from different patterns may overlap.
CANDIDATE_PATTERNS = (
    (
        "email",
        rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++{_AT}{_DOMAIN_CHAR}++(?:{_DOT}{_DOMAIN_CHAR}++)++",
    ),
    ("ip", r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}"),
    ("ip", rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])"),
    (
        "card",
        r"(?<![0-9])[0-9]{4}(?:(?:[ .-]?[0-9]{4}){3}|[ .-]?[0-9]{6}[ .-]?[0-9]{5})(?![0-9])",
    ),
    (
        "phone",
        r"(?=[+(\d])(?<!\d)(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    ),
    ("phone", r"[+(]?[0-9](?<![0-9]{2})(?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"),
    ("ssn", "(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"),
)

# Keywords that indicate each kind, and negative keywords that indicate a non-personal value.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "write to", "correo", "courriel"),
    "ip": ("ip", "host", "client", "login from"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
}
NEGATIVE_KEYWORDS = (
    *(
        "order",
        "invoice",
        "ticket",
        "serial",
        "isbn",
        "sku",
        "tracking",
        "version",
        "build",
    ),
    *("date", "total", "timestamp", "population", "bestellung", "commande", "pedido"),
)

# Patterns for a candidate's match-count features and boolean format features.
_COUNT_FEATURE_PATTERNS = (
    ".",
    "[0-9]",
    "[A-Za-z]",
    "[0-9]+",
    " ",
    r"\.",
    "-",
    "/",
    ":",
    r"[\[({]",
    "::",
    "@",
)
_FORMAT_FEATURE_PATTERNS = (
    r"^\+",
    r"^\(?0",
    "^[3-6]",
    r"(?i)\bdot\b",
    "^[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}$",
    r"[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$",
    "^[0-9]{1,3}(?:[ .][0-9]{3})+$",
    r"^(?:19|20)[0-9]{2}\b|^[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2}\b",
)


def features(candidate: Column) -> Column:
    """Build a numeric feature array from a candidate's kind, format and context."""
    kind = candidate["kind"]
    value = candidate["value"]
    before = lower(candidate["before"])
    after = candidate["after"]
    digit_groups = regexp_extract_all(value, lit("[0-9]+"), 0).cast("array<double>")
    has_keyword = coalesce(
        *(
            when(kind == k, _contains_keyword(before, words))
            for k, words in CONTEXT_KEYWORDS.items()
        )
    )
    format_features = [
        *(regexp_count(value, lit(pattern)) for pattern in _COUNT_FEATURE_PATTERNS),
        *(value.rlike(pattern) for pattern in _FORMAT_FEATURE_PATTERNS),
        exists(digit_groups, lambda group: group > 255),
        luhn_sum(extract_digits(value)) % 10 == 0,
    ]
    context_features = [
        has_keyword,
        _contains_keyword(before, NEGATIVE_KEYWORDS),
        before.rlike(r"(?:\w|\w[./:-])\z") | after.rlike(r"\A(?:\w|[./:-]\w)"),
        before.rlike(r"[0-9)] \z"),
        after.rlike(r"\A [0-9]{1,4}\b"),
    ]
    kind_features = [kind == name for name in KINDS]
    return array(
        *(
            feature.cast("double")
            for feature in kind_features + format_features + context_features
        )
    )


def _contains_keyword(text: Column, keywords: tuple[str, ...]) -> Column:
    return text.rlike(rf"(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})")
