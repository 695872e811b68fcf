"""Synthetic labelled sentences for training when no annotated text is available. All values are randomly generated."""

import random
import string
from collections.abc import Iterator
from enum import Enum

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flightlens.llm.pii.features import CUE_WORDS, NON_PII_WORDS, KEY_PREFIXES
from flightlens.llm.pii.patterns import extract_digits, iban_remainder, passes_luhn
from flightlens.llm.tasks import prepare_tasks

N_EXAMPLES = 12_000


class PiiContext(Enum):
    """The contexts in which a value of a given format counts as PII."""

    UNLESS_EXPLAINED = "anywhere but after a word such as 'order'"
    IF_ANNOUNCED = "only after a word such as 'phone'"
    NEVER = "nowhere"


# Template placeholders: # digit, % hex digit, ^ uppercase letter, ? alphanumeric, * word, ~ year, ! check digit.
VALUE_TEMPLATES = (
    (
        "mailbox",
        PiiContext.UNLESS_EXPLAINED,
        "* [at] * [dot] com|*(at)*.org|* at * dot net|*.*## @ *.de|*é*@*.fr",
    ),
    ("mailbox", PiiContext.NEVER, "* @ #.##|## @ ##.##"),
    (
        "network",
        PiiContext.UNLESS_EXPLAINED,
        "2%%%:%%%:%%%%:%%%%:%%:%%%%:%%%:%%%%|2%%%:%%%::%%%%:%|fe80::%%%%:%%%%",
    ),
    (
        "network",
        PiiContext.UNLESS_EXPLAINED,
        "#%:%%:%%:%%:%%:%%|1##[.]##[.]#[.]1##|2%%%:%%%::#",
    ),
    ("network", PiiContext.NEVER, "##:##:##|#:##:##|##:##:##:##|#:#:#"),
    (
        "account",
        PiiContext.UNLESS_EXPLAINED,
        "################|###############!|#### #### #### ####|####-####-####-####",
    ),
    (
        "account",
        PiiContext.UNLESS_EXPLAINED,
        "37## ###### ####!|34############!|################",
    ),
    (
        "account",
        PiiContext.IF_ANNOUNCED,
        "########|##########|############|#############|##################",
    ),
    ("account", PiiContext.NEVER, "~ ~ ~ ~|~ ~ ~|#.################|0.###########"),
    (
        "telephone",
        PiiContext.UNLESS_EXPLAINED,
        "(###) ###-####|###-###-####|###.###.####|1-###-###-####|(###)###-####",
    ),
    (
        "telephone",
        PiiContext.UNLESS_EXPLAINED,
        "0# ## ## ## ##|0## #### ####|0###/#######|00## ### ### ####",
    ),
    (
        "telephone",
        PiiContext.UNLESS_EXPLAINED,
        "+1 (###) ###-####|+1-###-###-####|+## ###/#######",
    ),
    (
        "telephone",
        PiiContext.IF_ANNOUNCED,
        "##########|###-####|### ### ###|0##########|### ### ####",
    ),
    (
        "telephone",
        PiiContext.NEVER,
        "~-~|#.###.###|##.#######|## ## ## ## ## ##|###.###.###.###|# # # # # # #|~ (###",
    ),
    ("ssn", PiiContext.UNLESS_EXPLAINED, "###-##-####"),
    ("ssn", PiiContext.IF_ANNOUNCED, "#########|### ## ####"),
    (
        "iban",
        PiiContext.UNLESS_EXPLAINED,
        "DE!! #### #### #### #### ##|GB!!^^^^##############|ES!!####################",
    ),
    ("iban", PiiContext.IF_ANNOUNCED, "^^##^^^^########|^^## #### #### #### ####"),
    (
        "birthdate",
        PiiContext.IF_ANNOUNCED,
        "~-0#-1#|1#/0#/~|2#.0#.~|#/#/##|1# March ~|July #, ~",
    ),
    (
        "secret",
        PiiContext.UNLESS_EXPLAINED,
        "|".join(f"{key}#{'?' * size}" for key in KEY_PREFIXES for size in (15, 35)),
    ),
    (
        "secret",
        PiiContext.IF_ANNOUNCED,
        "|".join(symbol * size for symbol in "%?" for size in (16, 24, 32, 40, 64)),
    ),
    ("secret", PiiContext.NEVER, "*-*-*-*-~|*_*_*_*_v#|978-#-###-#####-#"),
)
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "?": string.ascii_letters + string.digits,
}
_LIST_FRACTION = 0.15
_CUE_SEPARATORS = (
    " ",
    ": ",
    " is ",
    " number ",
    " no. ",
    " = ",
    ' = "',
    "=",
    " me on ",
    " #",
)
_VALUE_SUFFIXES = (" ", " ", ". ", ", ", '" ', "!! ", ") ", "\n")


def _random_word(draw: random.Random) -> str:
    return "".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 9)))


def _random_value(template: str, draw: random.Random) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol == "*":
            return _random_word(draw)
        return (
            str(draw.randint(1940, 2030))
            if symbol == "~"
            else draw.choice(_ALPHABETS.get(symbol, symbol))
        )

    value = "".join(map(expand_symbol, template))
    if "!!" in value:
        return value.replace(
            "!!", f"{98 - iban_remainder(value.replace('!!', '00')):02}"
        )
    if "!" in value:
        return next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(extract_digits(value) + digit)
        )
    return value.upper() if "%" in template and draw.random() < 0.2 else value


def example(seed: int) -> dict:
    """Generate a ``text`` with one or two values, and its ``spans`` (empty if the values are not PII in context)."""
    rng = random.Random(seed)
    kind, pii_context, templates = rng.choice(VALUE_TEMPLATES)
    template = rng.choice(templates.split("|"))
    cues = rng.choice([CUE_WORDS[kind], NON_PII_WORDS, None, None])
    prefix = "".join(f"{_random_word(rng)} " for _ in range(rng.randint(0, 6)))
    if cues:
        prefix += rng.choice(cues) + rng.choice(_CUE_SEPARATORS)
    is_pii = {
        PiiContext.UNLESS_EXPLAINED: cues is not NON_PII_WORDS
        or kind in ("mailbox", "iban", "secret"),
        PiiContext.IF_ANNOUNCED: cues is CUE_WORDS[kind],
        PiiContext.NEVER: False,
    }[pii_context]
    text, spans = prefix, []
    for _ in range(2 if rng.random() < _LIST_FRACTION else 1):
        text += " " * bool(spans)
        value = _random_value(template, rng)
        spans.append({"kind": kind, "start": len(text), "end": len(text) + len(value)})
        text += value
    return {
        "text": text + rng.choice(_VALUE_SUFFIXES) + _random_word(rng),
        "spans": spans * is_pii,
    }


def generate_labelled_examples(
    spark: SparkSession, n_examples: int = N_EXAMPLES, first_seed: int = 0
) -> DataFrame:
    """Return a deterministic DataFrame of :func:`example` rows."""
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )
    schema = pa.schema([("text", pa.string()), ("spans", pa.list_(span_type))])

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(example, batch["id"].to_pylist())), schema
            )

    prepare_tasks(spark)
    seeds_df = spark.range(first_seed, first_seed + n_examples)
    return seeds_df.mapInArrow(
        generate, "text string, spans array<struct<kind:string,start:int,end:int>>"
    )
