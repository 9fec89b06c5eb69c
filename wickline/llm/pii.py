"""PII detection and redaction using regex matching, checksum validation and context scoring.

Everything runs as a single projection of DataFrame functions, so there is no shuffle or skew.
Patterns use possessive quantifiers and match only from the start of a character run. They find the
same spans as their naive forms, without deep recursion or quadratic time on long runs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.expressions import let
from wickline.llm.spans import between, find_matches, replace_spans, sanitize_text

CONTEXT_BYTES = 48
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.5

# Words suggesting that a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "version",
    "isbn",
    "sku",
    "tracking",
)


def passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check ISO 7064: with its first four characters moved to the end, the number mod 97 is 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(account, "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return F.when(
        F.length(_extract_digits(value)).between(14, 19),
        passes_luhn(_extract_digits(value)),
    )


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    account = F.replace(value, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod_97(account)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Matches of ``pattern`` that pass the ``confirm`` validator get the base ``score``, which nearby
    ``context`` words raise. ``needs`` is a prefilter substring that every match must contain.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    confirm: Callable[[Column], Column] | None = None
    needs: str = ""


# Country codes by IBAN length, from the IBAN registry.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Match the exact length for known countries so that a trailing word cannot break the checksum.
_COUNTRY_BBAN = "|".join(
    rf"(?<=(?:{countries.replace(' ', '|')})..)(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
)
_GENERIC_BBAN = "(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
_HEXTET = r"\p{XDigit}{1,4}"
# Require four leading hex digits, not all letters, to avoid matching slice syntax and C++ scopes.
_COMPRESSED_IPV6 = rf"(?![A-Fa-f]{{4}})\p{{XDigit}}{{4}}(?::{_HEXTET}){{0,6}}::(?:{_HEXTET}(?::{_HEXTET}){{0,5}})?"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_SIXTEEN_DIGITS = "(?:[0-9]{16}|[0-9]{4}(?:[ -][0-9]{4}){3})"
_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_IP_CONTEXT_WORDS = ("ip", "host", "client", "login")

# These base scores are high enough that the context penalty never drops them below MIN_SCORE.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact", "courriel", "correo"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.75,
        _IP_CONTEXT_WORDS,
        _is_ipv4_address,
    ),
    Recognizer("card", "[0-9](?:[ -]?[0-9])++", 0.8, _CARD_CONTEXT_WORDS, _is_card),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        _PHONE_CONTEXT_WORDS,
        _is_phone,
        needs="+",
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"[A-Z](?<!\w.)[A-Z][0-9]{{2}}(?:{_COUNTRY_BBAN}|{_GENERIC_BBAN})(?!\w)",
        0.8,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        _is_iban,
    ),
    # A card number adjacent to another number, which the base pattern reads as one overlong number.
    Recognizer(
        "adjoined_card",
        f"(?=[0-9])(?:(?<=[0-9][ -]){_SIXTEEN_DIGITS}(?![0-9])"
        f"|(?<![0-9]){_SIXTEEN_DIGITS}(?=[ -][0-9]))",
        0.6,
        _CARD_CONTEXT_WORDS,
        _is_card,
    ),
    Recognizer(
        "ipv6",
        rf"(?<![\w:])(?:(?:{_HEXTET}:){{7}}{_HEXTET}|{_COMPRESSED_IPV6})(?![\w:])",
        0.6,
        _IP_CONTEXT_WORDS,
        needs=":",
    ),
    # These formats are prone to false positives, so they need a context word to reach MIN_SCORE.
    Recognizer(
        "ssn",
        "(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        0.3,
        ("ssn", "social security"),
        needs="-",
    ),
    Recognizer(
        "local_phone",
        r"(?=[0-9(])(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])"
        "[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def find_pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return PII spans as an array of ``start, priority, end, kind, score, byte_start, byte_end``.

    Spans are sorted by start, with ties broken by the order of ``recognizers``. Each recognizer
    scans the full text independently, so spans may overlap. A match that fails validation is
    dropped, not truncated. Null and empty texts return an empty array.
    """

    def find_spans(clean_text: Column, text_bytes: Column) -> Column:
        span_arrays = (
            _apply_recognizer(clean_text, text_bytes, rule, i)
            for i, rule in enumerate(recognizers)
        )
        return F.sort_array(
            F.filter(F.concat(*span_arrays), lambda span: span["score"] >= min_score)
        )

    return let(
        sanitize_text(text),
        lambda clean: let(
            clean.cast("binary"), lambda encoded: find_spans(clean, encoded)
        ),
    )


def detect_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` (see ``find_pii_spans``) for every input row.

    Duplicate rows and null IDs are preserved, and other columns are ignored. Empty input returns
    an empty result.
    """
    findings = find_pii_spans("text", recognizers, min_score)
    return documents.select("doc_id", findings.alias("findings"))


def redact_documents(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace PII in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    All rows and other columns are preserved, null texts stay null, and empty input returns an
    empty result. Texts are scanned in full regardless of length.
    """
    redacted = replace_spans(
        F.make_valid_utf8("text"),
        find_pii_spans("text", recognizers, min_score),
        lambda span: F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
    )
    return documents.withColumn("text", redacted)


def _apply_recognizer(
    text: Column, text_bytes: Column, recognizer: Recognizer, priority: int
) -> Column:
    def has_context_word(span: Column, terms: Sequence[str]) -> Column:
        before = between(
            text_bytes, span["byte_start"] - CONTEXT_BYTES, span["byte_start"]
        )
        after = between(text_bytes, span["byte_end"], span["byte_end"] + CONTEXT_BYTES)
        terms_pattern = "|".join(rf"\Q{term}\E" for term in terms) or "(?!)"
        context = F.concat_ws(" ", before, after)
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{terms_pattern})(?!\p{{L}})").cast(
            "int"
        )

    def score_span(span: Column) -> Column:
        bonus = CONTEXT_BONUS * has_context_word(span, recognizer.context)
        score = (
            recognizer.score
            + bonus
            - CONTEXT_PENALTY * has_context_word(span, NEGATIVE_CONTEXT_WORDS)
        )
        return F.struct(
            span["start"].alias("start"),
            F.lit(priority).alias("priority"),
            span["end"].alias("end"),
            F.lit(recognizer.kind).alias("kind"),
            F.round(F.least(score, F.lit(1.0)), 6).alias("score"),
            span["byte_start"].alias("byte_start"),
            span["byte_end"].alias("byte_end"),
        )

    candidates = find_matches(text, recognizer.pattern, text.contains(recognizer.needs))
    if recognizer.confirm:
        candidates = F.filter(
            candidates, lambda span: recognizer.confirm(span["value"])
        )
    return F.transform(candidates, score_span)
