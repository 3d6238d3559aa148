"""SQL expression builders for generating candidate PII spans and extracting their features.

All expressions operate on arrays within a row, so there is no shuffle, and run in time linear in
the text length regardless of the number of matches. Positions are zero-based code point offsets
with an exclusive end.
"""

from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")


class CandidateGenerator(NamedTuple):
    """A rule that extracts the leftmost matches of ``pattern`` from texts matching ``trigger``."""

    kind: str
    trigger: str
    pattern: str


# Standard formats, treated as PII whenever ``is_valid`` is true. Lookbehinds and possessive
# quantifiers prevent quadratic backtracking and stack overflows on long character runs.
BASE_GENERATORS = [
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator("ip", r"\d", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CandidateGenerator("card", r"\d", r"[0-9](?:[ -]?[0-9]){11,}+"),
    CandidateGenerator("phone", r"\+", r"\+[0-9][ ().0-9-]+[0-9]"),
]

# Loose patterns, which overlap and produce many false positives. The model filters their matches.
LOOSE_GENERATORS = [
    CandidateGenerator(
        "email",
        r"(?i)\.[a-z]|dot[ )\]]",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at | @ )[a-z0-9-]++"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[a-z][a-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        r"\d",
        r"(?<!\d)\d{4}(?:(?:[ .-]\d{4}){3}|\d{11,12}|[ .-]\d{6}[ .-]\d{5})(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        r"\d",
        r"(?<![\w+])(?:\(\d{2,5}\)|\d{2,5})(?:[ ./-]?\d{2,4}){2,4}(?!\w)",
    ),
    CandidateGenerator(
        "national_id", r"\d", r"(?<![\w-])\d{3}[ -]?\d\d[ -]?\d{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban", r"\d", r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?(?!\w)"
    ),
    CandidateGenerator(
        "secret", r"\d|AKIA", r"(?<![\w-])(?=AKIA|[A-Za-z_-]*+\d)[\w-]{16,}+"
    ),
    CandidateGenerator(
        "secret", "[=:]", r"(?<=[=:][ \x22\x27]{0,2})[^\s\x22\x27=:,;.]{6,}+"
    ),
]

# Keywords that indicate each kind of PII, and keywords that indicate a non-PII number or code.
CONTEXT_KEYWORDS = {
    "email": "contact e-mail email mail reach write",
    "ip": "address client host ip ipv6 server",
    "card": "amex card carte credit karte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    "national_id": "insurance passport security ssn taxpayer",
    "iban": "account bank iban konto transfer",
    "secret": "apikey bearer credential key passwd password pwd secret token",
}
NON_PII_KEYWORDS = (
    "build checksum commit invoice isbn order part serial sku ticket total version"
)

_CONTEXT_CHARS = 32
_SCAN_BLOCK_SIZE = 256


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def exclusive_scan(values: str, combine: str) -> str:
    """Build SQL for an exclusive prefix scan of an integer array, starting from 0.

    ``combine`` is a SQL expression over the accumulator ``a`` and the element ``b``. Appending to
    an array copies it, so the scan runs across blocks first and then within each block.
    """

    def scan(items, initial):
        step = let("a", "element_at(sofar, -1)", combine)
        prefixes = f"aggregate({items}, array({initial}), (sofar, b) -> concat(sofar, array({step})))"
        return f"slice({prefixes}, 1, size({items}))"

    block = f"slice(items, n * {_SCAN_BLOCK_SIZE} + 1, {_SCAN_BLOCK_SIZE})"
    blocks = let(
        "items",
        values,
        f"transform(sequence(0, int(size(items) / {_SCAN_BLOCK_SIZE})), n -> {block})",
    )
    totals = f"transform(blocks, block -> aggregate(block, 0, (a, b) -> {combine}))"
    block_scans = f"zip_with(blocks, {scan(totals, 0)}, (block, carried) -> {scan('block', 'carried')})"
    return f"flatten({let('blocks', blocks, block_scans)})"


def matches(text: str, generators: list[CandidateGenerator]) -> str:
    """Build SQL for each matching generator's matches and surrounding text: (kind, found, gaps)."""

    def build_match(kind, trigger, pattern):
        extracted = f"IF({text} RLIKE r'{trigger}', regexp_extract_all({text}, r'{pattern}', 0), NULL)"
        match = f"named_struct('kind', '{kind}', 'found', found, 'gaps', split({text}, r'{pattern}'))"
        return let("found", extracted, f"IF(size(found) > 0, {match}, NULL)")

    return f"filter(array({', '.join(build_match(*generator) for generator in generators)}), m -> m IS NOT NULL)"


def matches_to_candidates(all_matches: str) -> str:
    """Build SQL converting ``matches`` to (kind, start, end, value, before, after) candidates."""
    offsets = exclusive_scan(
        "transform(m.found, (value, i) -> length(m.gaps[i]) + length(value))", "a + b"
    )
    candidate = f"""named_struct(
        'kind', m.kind,
        'start', passed + length(m.gaps[i]),
        'end', passed + length(m.gaps[i]) + length(m.found[i]),
        'value', m.found[i],
        'before', right(m.gaps[i], {_CONTEXT_CHARS}),
        'after', left(m.gaps[i + 1], {_CONTEXT_CHARS}))"""
    return f"flatten(transform({all_matches}, m -> transform({offsets}, (passed, i) -> {candidate})))"


def luhn_remainder(value: str) -> str:
    """Build SQL for the Luhn sum of a string's digits modulo 10, which is 0 for a valid card."""
    digits = rf"reverse(regexp_extract_all({value}, r'\d', 0))"
    products = f"transform({digits}, (digit, place) -> int(digit) * (1 + place % 2))"
    return f"aggregate({products}, 0, (total, n) -> total + IF(n > 9, n - 9, n)) % 10"


def is_valid(candidate: str) -> str:
    """Build a SQL predicate that validates a base generator's ``candidate`` for its kind."""
    n_digits = rf"length(regexp_replace({candidate}.value, r'\D', ''))"
    return rf"""CASE {candidate}.kind
        WHEN 'ip' THEN forall(split({candidate}.value, r'\.'), part -> double(part) <= 255)
        WHEN 'card' THEN {n_digits} BETWEEN 12 AND 19 AND {luhn_remainder(f"{candidate}.value")} = 0
        WHEN 'phone' THEN {n_digits} BETWEEN 9 AND 15
        ELSE true END"""


def features(candidate: str) -> dict[str, str]:
    """Build SQL for the numeric format and context features of ``candidate``, keyed by name."""

    def count_matches(pattern):
        return f"size(regexp_extract_all({candidate}.value, r'{pattern}', 0))"

    def has_match(pattern, field="value"):
        return f"int({candidate}.{field} RLIKE r'{pattern}')"

    def preceded_by(keywords):
        return has_match(
            rf"(?iu)(?<!\pL)(?:{keywords.replace(' ', '|')})(?:\PL+\pL+){{0,2}}\PL*$",
            "before",
        )

    keyword_cases = " ".join(
        f"WHEN '{kind}' THEN {preceded_by(CONTEXT_KEYWORDS[kind])}" for kind in KINDS
    )
    return {f"is_{kind}": f"int({candidate}.kind = '{kind}')" for kind in KINDS} | {
        "length": f"length({candidate}.value)",
        "n_digits": count_matches(r"\d"),
        "n_capitals": count_matches("[A-Z]"),
        "n_groups": count_matches("[A-Za-z0-9]+"),
        "n_hyphens": count_matches("-"),
        "n_letter_digit_changes": count_matches(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        "has_brackets": has_match(r"[(\[]"),
        "spells_dot": has_match(r"(?i)\Wdot\W"),
        "starts_with_zero": has_match(r"^\(?0"),
        "ends_with_four_digits": has_match(r"\D\d{4}$"),
        "looks_like_date": has_match(
            r"^(?:(?:19|20)\d\d\D\d\d(?:\D\d\d|\d\d)|\d\d\D\d\d\D(?:19|20)\d\d)\b"
        ),
        "has_key_prefix": has_match("^(?:AKIA|AIza|gh[opsu]_|sk[-_]|xox[abp]-)"),
        "passes_luhn": f"int({candidate}.kind = 'card' AND {luhn_remainder(f'{candidate}.value')} = 0)",
        "own_cue": f"CASE {candidate}.kind {keyword_cases} END",
        "harmless_cue": preceded_by(NON_PII_KEYWORDS),
        "is_assigned": has_match(r"[=:][ \x22\x27]*$", "before"),
        "continues_a_code": has_match(r"(?:[/#$€£]|\w[.,-])\z", "before"),
        "is_continued": has_match(r"^(?:[/%]|[.,-]\d| ?[$€£])", "after"),
    }
