"""Regexes that generate candidate PII spans, and the labeling functions that vote on them.

Labelers are Spark SQL expressions over a span's ``kind`` and ``value``, and the text ``before`` and
``after`` it. The regexes avoid backtracking and do not retry inside a run that has just failed to
match, so they take linear time even on a text that is one long word or number.
"""

from collections.abc import Sequence
from string import digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    coalesce,
    col,
    conv,
    forall,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)


class PiiKind(NamedTuple):
    """The candidate regex, canonical format and context keywords for one kind of PII.

    Every match contains one of the ``signs`` substrings, a prefilter much cheaper than the regex.
    """

    signs: Sequence[str]
    pattern: str
    usual_form: str
    cues: str


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_NAME_PATTERN = r"\p{Lu}\p{Ll}++"
_STREET_SUFFIXES = (
    "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Ln|Drive|Dr|Court|Way"
)

PII_KINDS = {
    "email": PiiKind(
        ["@"],
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r".{1,64}@.*\.[A-Za-z]{2,}",
        "e-?mail|mail|contact|write|correo|courriel",
    ),
    "ip": PiiKind(
        digits,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"(?:(?:0|[1-9][0-9]{0,2})\b\.?){4}",
        "ip|host|client|login|address",
    ),
    "card": PiiKind(
        digits,
        r"[0-9](?:[ -]?[0-9]){12,}+",
        r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2} ?[0-9]{6} ?[0-9]{5}",
        "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    ),
    "phone": PiiKind(
        ["+"],
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[1-9][0-9]{0,2}(?:[ .-]?\(?[0-9]{1,4}\)?){2,5}",
        "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    ),
    "local_phone": PiiKind(
        digits,
        r"[(0-9](?<![0-9+].)(?<![0-9][ .-].)[0-9]{2,4}+(?:\) ?|[ ./-])[0-9]{3,4}+[ .-]?[0-9]{4}"
        r"(?![ -]?[0-9])",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}",
        "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    ),
    "national_id": PiiKind(
        ["-"],
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
        "ssn|social security|taxpayer",
    ),
    "iban": PiiKind(
        digits,
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[A-Z0-9]{1,3}\b)?",
        r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}[0-9 ]{8,}[A-Z0-9 ]*",
        "iban|account|bank|konto|compte|cuenta",
    ),
    "spelled_email": PiiKind(
        ["[at", "(at"],
        rf"(?<!{_EMAIL_LOCAL_CHARS}){_EMAIL_LOCAL_CHARS}++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        r".*(?:\.|dot. ?)[A-Za-z]{2,}",
        "e-?mail|mail|contact|write|correo|courriel",
    ),
    "address": PiiKind(
        digits,
        rf"[0-9](?<![0-9].)[0-9]{{0,4}}+ (?:{_NAME_PATTERN} ){{1,3}}(?:{_STREET_SUFFIXES})\b",
        ".* (?:Street|Avenue|Road|Boulevard|Lane|Drive)",
        "address|lives at|ship to|resides at",
    ),
    "name": PiiKind(
        [" "],
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!Dear |Call |Ask )(?:(?:Mrs?|Ms|Dr)\. {_NAME_PATTERN}(?: {_NAME_PATTERN})?"
        rf"|{_NAME_PATTERN} {_NAME_PATTERN})",
        r"(?:Mrs?|Ms|Dr|Herr|Frau|Madame|Monsieur|Señora?)\.? .*",
        "name|name is|dear|signed|regards|patient|customer",
    ),
}

# Spans of these kinds are always treated as PII if they satisfy ``passes_rule``.
RULE_KINDS = ["email", "ip", "card", "phone"]

# Gazetteers: common given names, top-level domains, IBAN country codes, card issuer prefixes and
# calling codes.
GIVEN_NAMES = """Ahmed Alice Ana Andreas Anna Antonio Barbara Bob Carlos Carmen Charles Daniel David
Elizabeth Emily Emma Fatima Hans James Jane Jean Jennifer Jessica John José Joseph Juan Julia Karen
Laura Linda Luis Maria María Marie Mark Mary Michael Mohammed Olivia Patricia Paul Peter Pierre
Priya Richard Robert Sarah Sophie Stefan Susan Thomas Wei William""".split()
TOP_LEVEL_DOMAINS = "com org net edu gov info io uk de fr es it nl ch at ca au".split()
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()
CARD_ISSUER_PREFIXES = "4 51 52 53 54 55 34 37 35 6011 65".split()
CALLING_CODES = "1 7 31 33 34 39 41 43 44 49 52 55 61 81 86 91".split()

# Words suggesting a capitalized pair is not a person's name, and words that precede non-PII numbers.
NON_PERSON_WORDS = (
    "The|License|Public|General|University|Company|Inc|New|North|South|Street|Version"
)
NON_PII_CUES = (
    "version|build|release|order|invoice|isbn|serial|sku|tracking|ticket|timestamp"
)


def passes_rule() -> Column:
    """Check whether a span of one of the ``RULE_KINDS`` is well-formed; null for other kinds."""
    value = col("value")
    n_digits = length(_extract_digits())
    octets_in_range = forall(
        split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return _by_kind(
        email=lit(True),
        ip=coalesce(octets_in_range, lit(False)),
        card=when(n_digits.between(16, 19), _passes_luhn()).otherwise(False),
        phone=n_digits.between(8, 15),
    )


def build_labeler_votes() -> dict[str, Column]:
    """Build each labeler's vote expression: 1 for PII, -1 for not PII, 0 to abstain."""
    value = col("value")
    before = lower("before")
    after = col("after")
    is_valid = _by_kind(
        ip=passes_rule(),
        phone=passes_rule(),
        card=when(length(_extract_digits()) <= 19, _passes_luhn()).otherwise(False),
        iban=_passes_mod_97(),
    )
    has_known_tld = regexp_extract(lower(value), "(?<![a-z])[a-z]++$", 0).isin(
        TOP_LEVEL_DOMAINS
    )
    in_gazetteer = _by_kind(
        email=has_known_tld,
        spelled_email=has_known_tld,
        card=value.rlike(f"^(?:{'|'.join(CARD_ISSUER_PREFIXES)})"),
        phone=value.rlike(rf"^\+(?:{'|'.join(CALLING_CODES)})"),
        iban=left(value, lit(2)).isin(IBAN_COUNTRIES),
        name=arrays_overlap(split(value, " "), lit(GIVEN_NAMES)),
    )
    format_checks = {
        name: value.rlike(f"^(?:{kind.usual_form})$")
        for name, kind in PII_KINDS.items()
    }
    cue_checks = {
        name: before.rlike(rf"\b(?:{kind.cues})\b.{{0,12}}$")
        for name, kind in PII_KINDS.items()
    }
    is_inside_token = before.rlike(r"(?:[\w/#$]|[0-9][.,])\z") | after.rlike(
        r"^(?:\w|[.,][0-9])"
    )
    return {
        "usual_form": _vote(_by_kind(**format_checks), 1),
        "checksum": _vote(is_valid, 1) + _vote(~is_valid, -1),
        "gazetteer": _vote(in_gazetteer, 1),
        "thing_gazetteer": _vote(
            _by_kind(name=value.rlike(rf"\b(?:{NON_PERSON_WORDS})\b")), -1
        ),
        "announced": _vote(_by_kind(**cue_checks), 1),
        "announced_otherwise": _vote(
            before.rlike(rf"\b(?:{NON_PII_CUES})\b.{{0,8}}$"), -1
        ),
        "inside_token": _vote(is_inside_token, -1),
    }


def build_surface_features() -> dict[str, Column]:
    """Build features that no labeler uses, so the classifier can generalize beyond the votes."""
    return {
        "after_colon": _vote(col("before").rlike(r": ?\z"), 1),
        "grouped": _vote(col("value").rlike("[0-9][ -][0-9]"), 1),
    }


def _vote(condition: Column, vote: int) -> Column:
    return when(condition, vote).otherwise(0)


def _by_kind(**cases: Column) -> Column:
    return coalesce(*[when(col("kind") == kind, case) for kind, case in cases.items()])


def _extract_digits() -> Column:
    return regexp_replace("value", "[^0-9]", "")


def _passes_luhn() -> Column:
    def compute_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits()), ""), compute_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _passes_mod_97() -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = conv(character, 36, 10).cast("int")
        return (remainder * when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = regexp_replace(replace("value", lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1
