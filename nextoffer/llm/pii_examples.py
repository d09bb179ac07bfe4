"""Synthetic annotated sentences for bootstrapping a PII span model when no labelled data exists.

Every name, address and number is generated from a template: ``#`` is any digit, ``%`` a digit from
2 to 9, ``^`` a hexadecimal digit, ``~`` a word and ``&`` an IPv4 octet.
"""

import json
import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# PII kind -> (value templates, context phrases that may precede the value).
_PII_TEMPLATES = {
    "email": (
        "~@~.com|~.~##@~#.~.org|~é@~.fr|~ @ ~.com|~ [at] ~ [dot] com|~(at)~.de|~ at ~ dot net",
        "write to|mail:|contact|reach me at|from",
    ),
    "ip": (
        "&.&.&.&|&[.]&[.]&[.]&|2001:^^^:^^^^::^^:^^^^|fe80::^^^^|2^^^:^^^^:^^^:^:^^^^:^^:^^^^:^^^^",
        "login from|client|IP|host",
    ),
    "card": (
        "4###############|5###############|37#############|4### #### #### ####|"
        "5###-####-####-####|4###.####.####.####|37## ###### #####",
        "card|Visa|paid with|card number:|tarjeta|Karte",
    ),
    "phone": (
        "+1 (###) %##-####|(%##) %##-####|%##-%##-####|%##.%##.####|1-%##-%##-####|0%# #### ####|"
        "+44 %# #### ####|0% ## ## ## ##|0%##/#######|(%#) #####-####|+49%########|%## %## ####",
        "call|phone:|Tel.|mobile|reach me at|fax",
    ),
    "national_id": ("###-##-####|###.###.###-##", "SSN|social security number|CPF"),
    "iban": (
        "DE## #### #### #### #### ##|GB##BANK##############|FR## #### #### #### #### #### ###",
        "IBAN|account|transfer to",
    ),
}
# Ambiguous numbers that count as PII only because of the preceding context phrase.
_CONTEXTUAL_PII_TEMPLATES = {
    "phone": "%##%######|%##-####|0%########",
    "card": _PII_TEMPLATES["card"][0],
}
# Hard negatives: non-PII values that resemble PII, with context phrases that may precede them.
_NON_PII_TEMPLATES = (
    (
        "20##-0%-1#|1#.0%.19##|0%/2#/20##|20##-0%-2# 1#:3#|19##-20##|200# 201# 202#",
        "on|date|in",
    ),
    ("1#:3#:5#|%:0#:2#|^^:^^:^^:^^:^^:^^|add::face|1:%:%", "time|at|MAC"),
    (
        "% ### ###|%#.###.###|%######|###.######|0.#############|%.###.###.###",
        "total|price|about",
    ),
    (
        "1%########|1%###########|1%#################|## ## ## ##|# # # # # # # #",
        "timestamp|id|got",
    ),
    ("~@~|~ @ ~|~@#.#.#|# @ #.##|~ (at) ~|~ @~", "install|see|follow"),
)
# Numbers in a PII-like format that the preceding context phrase identifies as non-PII.
_CONTEXTUAL_NON_PII_TEMPLATES = (
    "################|%##-%##-####|###-##-####|####-####-####|%#########|978-#-##-######-#|"
    "AB## #### ####",
    "order|invoice no.|tracking number|ticket #|serial|ISBN|SKU|part",
)
_SEPARATOR_TEMPLATES = (" ", ". ~ ~ ~ ", ", ~ ~ ~ ~ ", " ~ ~ ~ ~ ", "!\n")
_SCHEMA = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"


def generate_synthetic_annotations(
    spark: SparkSession, num_sentences: int = 2_000, seed: int = 0
) -> DataFrame:
    """Generate synthetic ``text, spans`` rows that mix PII with hard negatives."""
    rng = random.Random(seed)
    rows_json = json.dumps([_generate_sentence(rng) for _ in range(num_sentences)])
    return spark.range(0, 1, 1, 1).select(inline(from_json(lit(rows_json), _SCHEMA)))


def _generate_sentence(rng: random.Random) -> dict:
    text = _fill_template("~ " * rng.randrange(3), rng)
    spans = []
    for _ in range(rng.randint(1, 3)):
        kind, phrase, value = _generate_mention(rng)
        text += phrase and f"{phrase} "
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value + _fill_template(rng.choice(_SEPARATOR_TEMPLATES), rng)
    return {"text": text, "spans": spans}


def _generate_mention(rng: random.Random) -> tuple[str | None, str, str]:
    """Return a random (kind, context phrase, value) tuple. The kind is None for non-PII."""

    def choose_option(options: str) -> str:
        return rng.choice(options.split("|"))

    draw = rng.random()
    include_phrase = rng.random() < 0.5
    if draw < 0.5:
        kind = rng.choice([*_PII_TEMPLATES, "phone", "card"])
        templates, phrases = _PII_TEMPLATES[kind]
        value = _fill_template(choose_option(templates), rng)
        value = _with_check_digit(value) if kind == "card" else value
        return kind, choose_option(phrases) * include_phrase, value
    if draw < 0.58:
        kind = rng.choice(list(_CONTEXTUAL_PII_TEMPLATES))
        return (
            kind,
            choose_option(_PII_TEMPLATES[kind][1]),
            _fill_template(choose_option(_CONTEXTUAL_PII_TEMPLATES[kind]), rng),
        )
    if draw < 0.7:
        return (
            None,
            choose_option(_CONTEXTUAL_NON_PII_TEMPLATES[1]),
            _fill_template(choose_option(_CONTEXTUAL_NON_PII_TEMPLATES[0]), rng),
        )
    templates, phrases = rng.choice(_NON_PII_TEMPLATES)
    return (
        None,
        choose_option(phrases) * include_phrase,
        _fill_template(choose_option(templates), rng),
    )


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: rng.choice(string.digits[2:]),
        "^": lambda: rng.choice("0123456789abcdef"),
        "~": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
        "&": lambda: str(rng.randrange(256)),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _with_check_digit(number: str) -> str:
    digits = [int(digit) for digit in reversed(number[:-1]) if digit.isdigit()]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return number[:-1] + str(-luhn_sum % 10)
