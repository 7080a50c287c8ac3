"""Documents for the tests. All texts are synthetic."""

import random

from hypothesis import strategies
from pyspark.sql.functions import lit

from caretrail.llm.tables import create_local_df

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sto",
    "vé",
    "qui",
    "the",
    "ing",
    "ñ",
    "zor",
)

# Column names that the operators use internally or return.
CONFLICTING_COLUMN_NAMES = (
    "row rank count node pivot block bucket digest text_hash hash id kept held_out quality model chunks recipe"
    " length lines line_no ids position turn size sketch bytes"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces\tand a tab \r\n\r\n next \n",
    "It's they're we'll 'S '' 1234567 3.14 x2",
    "<s> special </s> <unk> <|endoftext|> strings<|endoftext|>",
    "no-break  space  em 　 wide\u0085 next ▁ sign▁ \x1c \x00 zero",
    "日本語のテキスト、 Привет мир \U0001f3e5\U0001f600 é ￿",
    " " * 40 + "indented" + " " * 33,
    "ab" * 3000,
)

# Short strings built from characters that affect token boundaries.
edge_case_text_strategy = strategies.lists(
    strategies.sampled_from(
        [*" \n\r\t ▁　'.1aé日", "  ", "the", "'s", "<s>", "<|endoftext|>"]
    ),
    max_size=14,
).map("".join)


def words(num_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(num_words, seed):
    rng = random.Random(seed)
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for word in words(num_words, seed)
    ).strip()


def make_edge_case_rows():
    """Build rows with edge-case and very long texts, null and extreme ids, a duplicate row, and an id with two texts."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(40_000, "long"),
                *(generate_prose(30 * n, n) for n in range(1, 9)),
            ]
        )
    )
    return [
        *rows,
        rows[-1],
        (15, generate_prose(20, "twin")),
        (None, generate_prose(25, "nameless")),
        (None, None),
        (-(2**63), "x y"),
    ]


def make_documents_df(spark, rows, num_partitions=3):
    """Create a DataFrame from (id, text) rows, with an extra column for every conflicting name."""
    df = create_local_df(spark, rows, "doc_id long, text string").coalesce(
        num_partitions
    )
    return df.withColumns(
        {
            "lang": lit(None).cast("string"),
            **dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")),
        }
    )


def sort_rows(rows):
    return sorted(rows, key=repr)
