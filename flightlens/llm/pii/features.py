"""Extract small integer features from a candidate span's format and surrounding context."""

import re

from flightlens.llm.pii.patterns import (
    CANDIDATE_PATTERNS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

N_LEVELS = 48
CONTEXT_CHARS = 96
CONTEXT_WORDS = 8

# Cue words that precede each kind of PII, in English, French, German and Spanish.
CUE_WORDS = {
    "mailbox": "email mail contact write courriel kontakt correo".split(),
    "network": "ip ipv6 address host client device mac adresse dirección".split(),
    "account": "card account visa mastercard amex credit debit carte compte karte konto tarjeta cuenta".split(),
    "telephone": "phone tel telephone call mobile cell fax whatsapp téléphone telefon handy teléfono móvil".split(),
    "ssn": "ssn social security taxpayer".split(),
    "iban": "iban bank transfer banque überweisung banco".split(),
    "birthdate": "born birth birthday birthdate dob naissance geboren geburtsdatum nacimiento".split(),
    "secret": "token key secret password passwd apikey bearer auth credential passwort clave contraseña".split(),
}
# Cue words that precede non-personal numbers and identifiers.
NON_PII_WORDS = """order invoice tracking ticket serial sku isbn doi ean barcode model version build release commit
    revision sha sha1 sha256 md5 checksum hash uuid timestamp published updated total population
    commande facture bestellung rechnung pedido factura""".split()
# Access key prefixes used by well-known services.
KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "gho_", "sk-", "sk_live_", "xoxb-", "xoxp-")

_WORD = re.compile(r"[^\W_]+")
_DIGIT_GROUP = re.compile(r"[0-9]+")
_YEAR = re.compile(r"(?:19|20)[0-9]{2}")
_CONTINUED_BEFORE = re.compile(r"[0-9A-Za-z][.,:/-]\Z")
_CONTINUED_AFTER = re.compile(r"[.,:/-][0-9A-Za-z]")
_ASSIGNMENT = re.compile(r"""[=:] ?["']?\Z""")


def _distance_to_cue(cues: list[str], reversed_words: list[str]) -> int:
    return next(
        (distance for distance, word in enumerate(reversed_words) if word in cues),
        N_LEVELS,
    )


def extract_features(text: str, span: Span) -> bytes:
    """Return the feature vector for ``span`` as one byte per feature, each less than :data:`N_LEVELS`."""
    value = text[span.start : span.end]
    after = text[span.end : span.end + 2]
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    digits = extract_digits(value)
    groups = _DIGIT_GROUP.findall(value) or [""]
    reversed_words = _WORD.findall(before.lower())[::-1][:CONTEXT_WORDS]
    pii_distance, non_pii_distance = (
        _distance_to_cue(cues, reversed_words)
        for cues in (CUE_WORDS[span.kind], NON_PII_WORDS)
    )
    format_features = (
        *(span.kind == kind for kind in CANDIDATE_PATTERNS),
        *map(value.count, " -./:(@"),
        len(value),
        len(set(value)),
        len(digits),
        sum(map(str.isupper, value)),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        sum(bool(_YEAR.fullmatch(group)) for group in groups),
        value.startswith(("0", "+")),
        value.startswith(KEY_PREFIXES),
        value[-1].isalpha(),
        13 <= len(digits) <= 19 and passes_luhn(digits),
        span.kind == "iban" and iban_remainder(value) == 1,
    )
    context_features = (
        pii_distance,
        non_pii_distance,
        pii_distance < non_pii_distance,
        bool(_ASSIGNMENT.search(before[-3:])),
        bool(_CONTINUED_BEFORE.search(before[-2:]) or _CONTINUED_AFTER.match(after)),
        before[-2:-1].isdigit() or after[1:].isdigit(),
    )
    return bytes(
        min(feature, N_LEVELS - 1) for feature in (*format_features, *context_features)
    )
