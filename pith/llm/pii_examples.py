"""Synthetic labelled sentences for bootstrapping a PII model when no labelled data exists.

All values are randomly generated and contain no real personal data. In a template, ``#`` is a digit,
``^`` an uppercase letter, ``~`` a lowercase letter, ``%`` a hexadecimal digit, ``*`` a letter or
digit, and ``!`` the Luhn check digit of the preceding digits.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    pmod,
    size,
    split,
    transform,
    xxhash64,
)

from pith.llm.pii_candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS, luhn_remainder

_PLACEHOLDERS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# Templates that count as PII even without a context keyword.
_DISTINCTIVE_TEMPLATES = {
    "email": [
        "~~~~ [at] ~~~~~ [dot] com",
        "~~~.~~~~(at)~~~~.org",
        "~~~~~ at ~~~~~~ dot ~~~",
    ],
    "ip": ["2%%%:%%%:%%%%::%%%", "2%%%" + 7 * ":%%%%", "fe80::%%%%:%%%:%%%%:%%%%"],
    "card": [
        "4###.####.####.###!",
        "5### #### #### ###!",
        "4##############!",
        "37##-######-####!",
    ],
    "phone": [
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
    ],
    "national_id": ["###-##-####"],
    "iban": [
        "DE## #### #### #### #### ##",
        "GB##^^^^##############",
        "NL## ^^^^ #### #### ##",
    ],
    "secret": [
        "AKIA" + 16 * "^",
        "AKIA" + 4 * "^^#^",
        "ghp_#" + 35 * "*",
        "sk-#" + 31 * "*",
    ],
}
# Templates that count as PII only when preceded by a context keyword of the same kind.
_AMBIGUOUS_TEMPLATES = {
    "email": ["~~~~~ at ~~~~~~.com"],
    "phone": ["##########", "###-####", "#### ######"],
    "national_id": ["#########", "### ## ####"],
    "secret": [
        "#" + 39 * "%",
        "#" + 31 * "%",
        "%#" + 16 * "%",
        "*#" + 22 * "*",
        "~~~~~~##",
    ],
}
# Hard negatives: dates, times, amounts, codes and plain words that the candidate generators also match.
_NON_PII_TEMPLATES = [
    "20##-0#-1#",
    "1#/0#/19##",
    "0#.0#.20##",
    "19##-20##",
    "1#:3#:0#",
    "##.####",
    "###.######",
    "1# ### ###",
    "2##.###.###",
    "#######",
    "19## 19## 20## 20##",
    "####.####.####.####",
    "####-####-####-####",
    "978-#-###-#####-#",
    "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
    "~~~~-~~~-~~~~~~-20##",
    "~~~~~_~~~~~~~_v#",
    "~~~~~~~~",
    "^~~~~~~~~~",
    "https://~~~~~~~.org/#######",
]
_NEUTRAL_CONTEXTS = ["", "~~", "~~~~~", "~~~ ~~~~~~"]
_SEPARATORS = [" ", " ", ": ", "=", ' = "', " is ", " number "]
_ENDINGS = ["", ".", " ~~~ ~~~~~", ", ~~~~", '" ~~~', ". ^~~~"]


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate (text, spans) rows. Each text contains one value, which has a span if it is PII."""

    def random_choice(options: Column, *salts: Column | str) -> Column:
        hash_value = xxhash64(lit(seed), "id", *map(lit, salts))
        return options[pmod(hash_value, size(options)).cast("int")]

    entries = (
        f"'{placeholder}', {_sql_array(chars)}"
        for placeholder, chars in _PLACEHOLDERS.items()
    )
    alphabets = expr(f"map({', '.join(entries)})")

    def render_template(template: Column, name: str) -> Column:
        def fill_placeholder(char, position):
            return coalesce(random_choice(alphabets[char], name, position), char)

        return array_join(transform(split(template, ""), fill_placeholder), "").alias(
            name
        )

    structs = ", ".join(
        f"named_struct('kind', '{kind}', 'forms', {_sql_array(templates)}, 'cues', {_sql_array(contexts)})"
        for kind, templates, contexts in _build_template_cases()
    )
    sampled_cases = spark.range(n_examples).withColumn(
        "it", random_choice(expr(f"array({structs})"), "case")
    )
    prefix = concat(
        lit("^~~~ "),
        random_choice(col("it.cues"), "cue"),
        random_choice(lit(_SEPARATORS), "link"),
    )
    parts = sampled_cases.select(
        "it.kind",
        render_template(prefix, "lead"),
        render_template(random_choice(col("it.forms"), "form"), "value"),
        render_template(random_choice(lit(_ENDINGS), "ending"), "ending"),
    )
    check_digit = f"string((10 - {luhn_remainder("replace(value, '!', '0')")}) % 10)"
    span = "named_struct('kind', kind, 'start', length(lead), 'end', length(lead || value))"
    return parts.selectExpr(
        f"lead || replace(value, '!', {check_digit}) || ending AS text",
        f"IF(kind = 'harmless', array(), array({span})) AS spans",
    )


def _build_template_cases() -> list[tuple[str, list[str], list[str]]]:
    """Build the (kind, templates, contexts) combinations to sample from uniformly."""
    non_pii_keywords = NON_PII_KEYWORDS.split()
    cases = 6 * [("harmless", _NON_PII_TEMPLATES, _NEUTRAL_CONTEXTS)] + [
        ("harmless", _NON_PII_TEMPLATES, non_pii_keywords)
    ]
    cases += [
        ("harmless", _DISTINCTIVE_TEMPLATES[kind], non_pii_keywords)
        for kind in ("phone", "national_id")
    ]
    for kind, templates in _DISTINCTIVE_TEMPLATES.items():
        cases += [
            (kind, templates, CONTEXT_KEYWORDS[kind].split()),
            (kind, templates, _NEUTRAL_CONTEXTS),
        ]
    for kind, templates in _AMBIGUOUS_TEMPLATES.items():
        cases += [
            (kind, templates, CONTEXT_KEYWORDS[kind].split()),
            ("harmless", templates, 3 * _NEUTRAL_CONTEXTS + non_pii_keywords),
        ]
    return cases


def _sql_array(values: Iterable[str]) -> str:
    return f"array({', '.join(map(repr, values))})"
