"""Synthetic annotated sentences for training a model when no annotated documents are available.

Values are generated from masks: `#` is a digit, `%` a hex digit, `&` an uppercase letter, `*` a letter or digit and
`~` a word. Hard negatives such as dates, order numbers and checksums teach the model to distinguish them from PII.
"""

import json
import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from gustline.llm.pii.patterns import PII_KEYWORDS, NON_PII_KEYWORDS

ANNOTATED_DDL = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Formats that are PII regardless of context.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "~ [at] ~ [dot] com",
        "~(at)~.org",
        "~[at]~.net",
        "~ at ~ dot com",
        "~é@~.fr",
        "~.~##@~.de",
        "~ @ ~.es",
    ),
    "ip": (
        "2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%",
        "2001:db8:%%%::%%%%",
        "fe80::%%%%:%%%%:%%%%",
        "1##[.]##[.]1##[.]#",
    ),
    "card": (
        "4### #### #### ####",
        "5###-####-####-####",
        "4###.####.####.####",
        "37## ###### #####",
    ),
    "phone": (
        *(
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+1 (###) ###-####",
            "+## ## ### ## ##",
            "+##/###/######",
        ),
        *("0# ## ## ## ##", "0### #######", "0##/#######", "0## #### ####"),
    ),
    "iban": (
        "DE## #### #### #### #### ##",
        "FR#########################",
        "GB## &&&& #### #### #### ##",
    ),
    "ssn": ("###-##-####",),
    "secret": ("sk_" + 28 * "*", 40 * "*"),
}

# Formats that are PII only when preceded by a matching keyword.
_AMBIGUOUS_FORMATS = {
    "card": ("4" + 15 * "#", 16 * "#", "37" + 13 * "#"),
    "phone": (10 * "#", 11 * "#", "###-####", "6## ### ###", "#### ####"),
    "ssn": (9 * "#", "### ## ####"),
    "secret": (32 * "%", 40 * "%", 64 * "%", "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
}

# Formats that are never PII.
_NON_PII_FORMATS = (
    *(
        "20##-0#-1#",
        "1#.0#.19##",
        "0#/1#/20##",
        "0#.0#.20##",
        "20##-1#-0# 1#:3#:0#",
        "1#:2#:5#",
        "19##-20##",
        "#:#:#",
    ),
    *(
        "# ### ###",
        "1#.###.###",
        "#.#######",
        "4#.######",
        "0.#########",
        "1#.#.#####.###",
        "978-#-###-#####-#",
    ),
    *(
        "## ## ## ##",
        "# # # # # # # #",
        "19## 19## 20## 20##",
        "3##.9##.###.###",
        "(20##) ###-###",
        "&&##&&&&####",
    ),
    *(
        "~@#.#.##",
        "~ @ ##.##",
        "~/~/20##/~-~-~",
        "~_~_~_~_v#_~",
        "~-~-~-~-~-20##",
        "~::~#",
    ),
)

_ALPHABETS = {"#": string.digits, "%": "0123456789abcdef", "&": string.ascii_uppercase}
_ALPHABETS["*"] = string.ascii_letters + string.digits

# Pairs of (separator between a keyword and its value, closing delimiter).
_SEPARATORS = (
    *((sep, "") for sep in (" ", ": ", "=", " is ", " no. ", " number ", " me on ")),
    (' = "', '"'),
)


def _fill_mask(mask: str, rng: random.Random) -> str:
    def expand_char(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        return rng.choice(_ALPHABETS.get(char, char))

    return "".join(map(expand_char, mask))


def _generate_sentence(rng: random.Random) -> dict:
    formats = rng.choice(
        [_UNAMBIGUOUS_FORMATS, _AMBIGUOUS_FORMATS, {None: _NON_PII_FORMATS}]
    )
    kind = rng.choice(list(formats))
    kind_keywords = PII_KEYWORDS.get(kind, ())
    keyword_groups = (
        [kind_keywords, ("~",)]
        if formats is _UNAMBIGUOUS_FORMATS
        else [kind_keywords, ("~",), NON_PII_KEYWORDS]
    )
    keyword = rng.choice(rng.choice([group for group in keyword_groups if group]))
    separator, closing = rng.choice(_SEPARATORS)
    prefix = _fill_mask(rng.choice(["", "~ ", "~ ~, ", "~.\n"]), rng)
    before = (
        prefix
        + rng.choice([str.lower, str.title, str.upper])(_fill_mask(keyword, rng))
        + separator
    )
    value = _fill_mask(rng.choice(formats[kind]), rng)
    after = closing + _fill_mask(rng.choice(["", ".", " ~ ~.", ", ~", "\n~"]), rng)
    span = {"kind": kind, "start": len(before), "end": len(before) + len(value)}
    return {
        "text": before + value + after,
        "spans": (
            [span]
            if formats is _UNAMBIGUOUS_FORMATS or keyword in kind_keywords
            else []
        ),
    }


def generate_synthetic_sentences(
    spark: SparkSession, n: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate `n` sentences with the `ANNOTATED_DDL` schema. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    sentences = lit(json.dumps([_generate_sentence(rng) for _ in range(n)]))
    return spark.range(1).select(
        inline(from_json(sentences, f"array<struct<{ANNOTATED_DDL}>>"))
    )
