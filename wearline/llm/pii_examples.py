"""Generate synthetic training data for the PII model when no annotated text is available.

Fake entities and hard negatives (non-PII look-alikes) are generated from templates and inserted between words from the
corpus. None of the values is real.
"""

import random
import re
import string
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wearline.llm.batches import whole_text
from wearline.llm.frames import sample_per_label, materialise
from wearline.llm.pii_features import ANCHOR, extract_digits, luhn_sum
from wearline.llm.spans import SPANS_TYPE, Span
from wearline.tasks import map_partition_rows

# Template syntax: # is a digit, % a valid Luhn check digit, ! an invalid one, <...> a placeholder, {...} the entity.
ENTITY_TEMPLATES = {
    "email": (
        "{<word>@<word>.<domain>}",
        "{<word>.<word>@<word>.<domain>}",
        "{<word>.##@<word>#.<word>.<domain>}",
        "{<word> [at] <word> [dot] <domain>}",
        "{<word>.<word> [at] <word> [dot] <domain>}",
        "{<word> (at) <word> (dot) <domain>}",
        "{<word>[at]<word>.<domain>}",
        "{<word> @ <word>.<domain>}",
    ),
    "ip": ("{<octet>.<octet>.<octet>.<octet>}",),
    "card": (
        "{###############%}",
        "{#### #### #### ###%}",
        "{####-####-####-###%}",
        "{#### ###### ####%}",
    ),
    "phone": (
        "{+# (###) ###-####}",
        "{+## ### #######}",
        "{+## ## #### ####}",
        "{(###) ###-####}",
        "{###-###-####}",
        "{###.###.####}",
        "tel: {0### #######}",
        "phone: {##########}",
    ),
    "ssn": ("{###-##-####}", "SSN {###-##-####}", "SSN: {### ## ####}"),
    "iban": (
        "{<country>## #### #### #### #### ##}",
        "IBAN {<country>####################}",
    ),
    "birthdate": (
        "born on {<day> <month> <year>}",
        "DOB: {<day>/<day>/<year>}",
        "date of birth: {<year>-0#-1#}",
    ),
    "address": (
        "{<octet> <Word> <street>}",
        "{#### <Word> <street>}",
        "at {<octet> <Word> <Word> <street>}",
    ),
    "name": (
        "<title> {<Word> <Word>}",
        "<title> {<Word> <Word>}",
        "<title> {<Word>}",
        "my name is {<Word> <Word>}",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    *(
        "<digits>",
        "<digits>",
        "order <digits>",
        "<octet>",
        "<octet> <Word>",
        "<octet> <Word> <Word>",
        "<year>",
    ),
    *(
        "<year>-<year>",
        "<year>-0#-1#",
        "<day>/<day>/<year>",
        "on <day> <month> <year>",
        "##:##:##",
        "$#,###.##",
    ),
    *(
        "version #.",
        "Version #.#",
        "v#.##.#",
        "<octet>.<octet>.<octet>",
        "<octet>.9##.<octet>.7##",
    ),
    "##.####, -##.####",
    *(
        "###############!",
        "###############!",
        "#### #### #### ###!",
        "ISBN ###-#-##-######-#",
        "pages ###-###",
    ),
    *(
        "<hex>",
        'id = "<hex>"',
        "@<word>",
        "<word>#",
        "(c) <year> <Word> <Word>",
        "### ### ###",
        "<country>-###",
    ),
)
_PLACEHOLDER_VALUES = {
    "domain": "com org net edu de fr es io".split(),
    "country": "DE FR ES GB NL AT".split(),
    "month": "January February March April May June July August September October November December".split(),
    "street": "Street Road Avenue Lane Drive Boulevard".split(),
    "title": "Mr. Mrs. Ms. Mx. Dr. Prof. Mr Mrs Ms Dr".split(),
}
_PUNCTUATION = ("", "", "", "", ".", ",", ";", "!", ")")


def generate_synthetic_examples(
    docs: DataFrame, count: int = 3000, sample_bytes: int = 1 << 20
) -> DataFrame:
    """Generate about `count` rows (text, spans), with context words from a `sample_bytes` sample of the corpus."""
    sample = sample_per_label(
        docs.select(lit(0).alias("label"), whole_text("text").alias("text")),
        sample_bytes,
    )
    # Add one empty text so that an empty corpus still produces examples.
    context_texts = materialise(
        sample.select("text").union(
            docs.sparkSession.range(1, numPartitions=1).select(lit(""))
        )
    )
    generate_rows = partial(_iter_examples, per_text=-(-count // context_texts.count()))
    return map_partition_rows(
        context_texts, generate_rows, f"text string, spans {SPANS_TYPE}"
    )


def _iter_examples(rows: Iterator[dict], per_text: int) -> Iterator[tuple]:
    for row in rows:
        rng = random.Random(row["text"])
        words = [word for word in row["text"].split() if not ANCHOR.search(word)]
        for _ in range(per_text):
            yield example(rng, words)


def example(rng: random.Random, words: list[str]) -> tuple[str, list[Span]]:
    """Return a text containing one entity and one hard negative in random order, along with the entity's span."""

    def sample_context(min_words: int) -> list[str]:
        start = rng.randrange(len(words) + 1)
        length = rng.randint(min_words, 4)
        return (
            words[start : start + length]
            + [_sample_placeholder(rng, "word") for _ in range(length)]
        )[:length]

    kind = rng.choice(
        [
            kind
            for kind, templates in ENTITY_TEMPLATES.items()
            for _ in range(len(templates) + 2)
        ]
    )
    snippets = [
        _fill_template(rng, rng.choice(templates)) + rng.choice(_PUNCTUATION)
        for templates in (ENTITY_TEMPLATES[kind], HARD_NEGATIVE_TEMPLATES)
    ]
    prefix, entity, suffix = re.split("[{}]", snippets[0])
    before = sample_context(0)
    after = sample_context(0)
    if rng.random() < 0.5:
        before += [snippets[1], *sample_context(1)]
    else:
        after = [*sample_context(1), snippets[1], *after]
    left_text = " ".join([*before, prefix])
    return left_text + entity + " ".join([suffix, *after]), [
        Span(kind, len(left_text), len(left_text) + len(entity))
    ]


def _fill_template(rng: random.Random, template: str) -> str:
    text = re.sub("#", lambda _: rng.choice(string.digits), template)
    text = re.sub(r"<(\w+)>", lambda match: _sample_placeholder(rng, match[1]), text)
    check_digit = -luhn_sum([*extract_digits(text), 0]) % 10
    return text.replace("%", str(check_digit)).replace(
        "!", str((check_digit + rng.randint(1, 9)) % 10)
    )


def _sample_placeholder(rng: random.Random, name: str) -> str:
    match name:
        case "word":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        case "Word":
            return _sample_placeholder(rng, "word").capitalize()
        case "digits":
            return "".join(rng.choices(string.digits, k=rng.randint(1, 13)))
        case "hex":
            return rng.randbytes(rng.randint(4, 20)).hex()
        case "octet":
            return str(rng.randint(0, 255))
        case "day":
            return str(rng.randint(1, 28))
        case "year":
            return str(rng.randint(1930, 2030))
    return rng.choice(_PLACEHOLDER_VALUES[name])
