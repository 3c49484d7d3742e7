"""Synthetic labelled sentences for training the default personal data model without real PII.

Each sentence contains one generated value in a random context. In a template, ``#`` stands for a
digit, ``%`` for a digit from 2 to 9, ``x`` for a hexadecimal digit, ``*`` for a letter, and a
trailing ``!`` for the Luhn check digit.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    isnotnull,
    length,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from intake_analytics.functions.columns import with_pushdown_barrier
from intake_analytics.llm.personal_formats import (
    CONTEXT_KEYWORDS,
    NEGATIVE_KEYWORDS,
    extract_digits,
    luhn_sum,
)
from intake_analytics.llm.rows import nested_literal, fields

# Formats that count as personal data unless preceded by a negative keyword.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        *("*****@******.com", "****.***## @ *****.org", "****** [at] ***** [dot] com"),
        *("****(at)******(dot)net", "***** at ****** dot org", "*.*****[at]****.**.uk"),
    ),
    "ip": (
        *("1##.##.#.1##", "##[.]1##[.]#[.]##", "1##.##.##[.]#", "2xxx:xxx::xxxx"),
        *("2xxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx", "fe80::xxx:xxxx:xxxx:xxxx"),
    ),
    "card": (
        *("4##############!", "4### #### #### ###!", "5###-####-####-###!"),
        *("4###.####.####.###!", "37## ###### ####!", "5##############!"),
    ),
    "phone": (
        *("(%##) %##-####", "%##-%##-####", "%##.%##.####", "+1 (%##) %##-####"),
        *(
            "+%# ## #### ####",
            "0% ## ## ## ##",
            "0%# #### ####",
            "(0%#) #######",
            "0%##/#######",
        ),
    ),
    "ssn": ("###-##-####",),
}
# Formats that count as personal data only when preceded by a context keyword for their kind.
AMBIGUOUS_TEMPLATES = {
    "phone": ("%#########", "%##-####", "%## ### ###", "0%#########", "%## %## ####"),
    "ssn": ("#########", "### ## ####"),
}
# Dates, times, amounts, versions, identifiers and phrases that resemble personal data.
NEGATIVE_TEMPLATES = (
    *(
        "20##-0%-1#",
        "1#.0%.20##",
        "0%/1#/19##",
        "19##-20##",
        "20##-0%-2# 1#:3#:0#",
        "1#:4#:2#",
    ),
    *(
        "% ### ###",
        "%#.###.###",
        "%.###.%##.9##",
        "#.########",
        "##.######",
        "1# %# ## %# ##",
    ),
    *(
        "978-#-##-######-#",
        "1############",
        "%#######",
        "%######",
        "1###-####-####-####",
    ),
    *(
        "xxxxa#########bxxxxxxxx",
        "##########cxxxxxxx",
        "xxxxxxxd##########",
        "ID#########",
    ),
    *(
        "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx",
        "xxxxxxxx-####-####-####-xxxxxxxxxxxx",
    ),
    *(
        "xx:xx:xx:xx:xx:xx",
        "9###############",
        "***::***",
        "****** at *******.com",
        "#.#.9##.#",
    ),
)
NEUTRAL_PREFIXES = (
    "",
    "***** ",
    "*** ******: ",
    "****. ",
    "*****, ** ",
    "\n",
    "**** (",
    "**** #### ",
)
SUFFIXES = (
    "",
    ".",
    " *****",
    ", *** ****",
    ". ****",
    "\n",
    ") ***",
    " 9###############",
)

_PLACEHOLDERS = {
    "#": "0123456789",
    "%": "23456789",
    "x": "0123456789abcdef",
    "*": "abcdefghijklmnopqrstuvwxyz",
}


def generate_labelled_sentences(
    spark: SparkSession, num_rows: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``num_rows`` rows of synthetic ``text`` with labelled ``personal_data`` spans."""
    specs = nested_literal(
        _build_example_specs(),
        "array<struct<kind:string, shape:string, cues:array<string>>>",
    )
    row_seeds = spark.range(num_rows).select(xxhash64("id", lit(seed)).alias("draw"))
    parts = row_seeds.select(
        "draw", fields(_random_choice(specs, lit("recipe")))
    ).select(
        "kind",
        concat(
            _fill_random_template("lead", NEUTRAL_PREFIXES),
            _random_choice(col("cues"), lit("cue")),
        ).alias("lead"),
        _fill_random_template("tail", SUFFIXES).alias("tail"),
        with_pushdown_barrier(_fill_template(col("shape"), "value")).alias("value"),
    )
    digits = extract_digits(replace("value", lit("!"), lit("0")))
    value = replace("value", lit("!"), pmod(-luhn_sum(digits), 10).cast("string"))
    start = length("lead")
    label = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return parts.select(
        concat("lead", value, "tail").alias("text"),
        F.filter(array(label), lambda span: isnotnull(span["kind"])).alias(
            "personal_data"
        ),
    )


def _build_example_specs() -> list[dict]:
    """Pair each template with its possible keyword prefixes and its kind (None for negatives)."""

    def make_spec(
        kind: str | None, template: str, keywords: tuple[str, ...] = ()
    ) -> dict:
        prefixes = [
            f"{keyword}{sep}"
            for keyword in keywords
            for sep in (" ", ": ", " no. ", " is ")
        ]
        return {"kind": kind, "shape": template, "cues": prefixes or [""]}

    specs = []
    for kind, templates in UNAMBIGUOUS_TEMPLATES.items():
        for template in templates:
            specs += [
                make_spec(kind, template),
                make_spec(kind, template, CONTEXT_KEYWORDS[kind]),
            ]
            specs += (
                [make_spec(None, template, NEGATIVE_KEYWORDS)]
                if kind in AMBIGUOUS_TEMPLATES
                else []
            )
    for kind, templates in AMBIGUOUS_TEMPLATES.items():
        for template in templates:
            specs += [make_spec(kind, template, CONTEXT_KEYWORDS[kind])]
            specs += [
                make_spec(None, template),
                make_spec(None, template, NEGATIVE_KEYWORDS),
            ]
    for template in NEGATIVE_TEMPLATES:
        specs += [
            make_spec(None, template),
            make_spec(None, template, NEGATIVE_KEYWORDS),
        ]
    return specs


def _random_choice(choices: Column, *salts: Column) -> Column:
    return choices[pmod(xxhash64("draw", *salts), size(choices)).cast("int")]


def _fill_random_template(salt: str, templates: tuple[str, ...]) -> Column:
    return _fill_template(
        _random_choice(nested_literal(templates, "array<string>"), lit(salt)), salt
    )


def _fill_template(template: Column, salt: str) -> Column:
    alphabets = {
        placeholder: list(alphabet) for placeholder, alphabet in _PLACEHOLDERS.items()
    }
    choices = nested_literal(alphabets, "map<string, array<string>>")

    def fill_placeholder(char: Column, position: Column) -> Column:
        return coalesce(
            _random_choice(try_element_at(choices, char), lit(salt), position), char
        )

    return array_join(transform(split(template, ""), fill_placeholder), "")
