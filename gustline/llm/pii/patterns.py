"""Regex patterns for definite and candidate PII, and the features used to classify candidates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    split,
    translate,
    when,
)

from gustline.llm.pii.arrays import let, matches

# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic backtracking and
# stack overflows on long runs of letters or digits.
STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# High-recall patterns: obfuscated and non-ASCII addresses, IPv6, national phone numbers, account numbers and keys.
LOOSE_PATTERNS = {
    "email": (
        r"(?i)(?<![\pL\d._%+-])[\pL\d._%+-]{1,64}+(?: ?(?:@|[\[(]at[\])]) ?| at (?=[\pL\d-]{1,63}+ dot ))"
        r"[\pL\d-]{1,63}+(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\pL\d-]{1,63}+){1,6}"
    ),
    "ip": (
        r"(?<![\w:])(?:(?=[A-Fa-f:]{0,38}+\d)\p{XDigit}{0,4}+(?::\p{XDigit}{0,4}+){2,7}|\d{1,3}(?:\[\.\]\d{1,3}){3})"
        r"(?![\w:])"
    ),
    "card": r"(?<!\w)\d{4}(?:(?:[ .-]?\d{4}){3}|[ .-]?\d{6}[ .-]?\d{5})(?!\w)",
    "phone": r"(?<![\w+])\+?\(?\d(?:[ ()./-]{0,2}\d){6,14}(?!\w)",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
    "ssn": r"(?<!\w)\d{3}[ -]?\d\d[ -]?\d{4}(?!\w)",
    "secret": r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{20,}+={0,2}",
}
PII_KINDS = tuple(LOOSE_PATTERNS)

# Every match of every pattern contains one of these, while most texts contain none.
_PREFILTER_PATTERN = r"[0-9@]|(?i)[\[(]at[\])]| dot "

# Context keywords that indicate each kind of PII, and keywords that indicate non-personal numbers and codes.
PII_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "ipv6", "address", "client", "host", "adresse"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "whatsapp",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social security", "taxpayer"),
    "secret": (
        "token",
        "secret",
        "password",
        "passwd",
        "key",
        "apikey",
        "bearer",
        "passwort",
    ),
}
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "tracking",
        "serial",
        "ticket",
        "part",
        "sku",
        "isbn",
        "doi",
        "ref",
        "total",
        "population",
    ),
    *(
        "version",
        "build",
        "commit",
        "checksum",
        "sha256",
        "md5",
        "uuid",
        "timestamp",
        "rechnung",
        "commande",
        "pedido",
    ),
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(digits: Column) -> Column:
    """Check that there are 13 to 19 digits with a valid Luhn checksum."""
    doubled = translate(digits, "0123456789", "0246813579")

    def add_digit(acc: Column, position: Column) -> Column:
        return acc + when(position % 2 == 0, doubled).otherwise(digits).substr(
            -position, lit(1)
        ).cast("int")

    checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
    return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


def _is_valid_match(match: Column) -> Column:
    kind, value = match["kind"], match["value"]
    octets = split(value, r"\.")
    return (
        when(
            kind == "ip",
            forall(
                octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
            ),
        )
        .when(kind == "card", let(_extract_digits(value), _is_card_number))
        .when(kind == "phone", length(_extract_digits(value)).between(9, 15))
        .otherwise(True)
    )


def may_contain_pii(text: Column) -> Column:
    """Return false if no pattern can match. This cheap prefilter lets most texts skip the other regex scans."""
    return text.rlike(_PREFILTER_PATTERN)


def find_strict_matches(text: Column) -> Column:
    """Return the strict pattern `matches` that pass validation. Substrings of an invalid match are not retried."""
    return F.filter(
        concat(
            *(matches(text, pattern, kind) for kind, pattern in STRICT_PATTERNS.items())
        ),
        _is_valid_match,
    )


def find_candidate_matches(text: Column) -> Column:
    """Return the loose pattern `matches`. Matches of different kinds may overlap."""
    return concat(
        *(matches(text, pattern, kind) for kind, pattern in LOOSE_PATTERNS.items())
    )


def _contains_keyword(context: Column, keywords: tuple[str, ...]) -> Column:
    return context.rlike(rf"(?iu)(?<!\pL)(?:{'|'.join(keywords)})(?!\pL)")


def features(candidate: Column) -> Column:
    """Encode a candidate's kind, format and context as an array of integer features."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )
    has_kind_keyword = coalesce(
        *(
            when(kind == name, _contains_keyword(before, keywords))
            for name, keywords in PII_KEYWORDS.items()
        )
    )
    format_features = [
        length(value),
        *(
            regexp_count(value, lit(pattern))
            for pattern in (r"\d", "[a-z]", "[A-Z]", " ", "-", r"\.", ":", "/")
        ),
        value.rlike(r"[(\[]"),
        value.rlike(r"\A[+0]"),
        value.rlike(r"\A\p{XDigit}++\z"),
        value.rlike(
            r"\A(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)(?!\d)"
        ),
        value.rlike(r"(?:\A|\D)\d{3}\D{1,2}\d{2,3}\D\d{4}\z"),
        value.rlike(r"[ .\])]\pL{2,6}\z"),
        let(_extract_digits(value), _is_card_number),
    ]
    context_features = [
        has_kind_keyword,
        _contains_keyword(before, NON_PII_KEYWORDS),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"[/#$€£.,-]\z"),
        after.rlike(r"\A(?:[/.,:-]\w| ?(?:%|€|USD|EUR|km|kg|bytes))"),
    ]
    kind_features = [kind == name for name in PII_KINDS]
    return array(
        *(
            feature.cast("int")
            for feature in kind_features + format_features + context_features
        )
    )
