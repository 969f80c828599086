"""Small test corpora for the text operators. All texts and IDs are synthetic."""

import random
import re
from collections.abc import Sequence

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.llm.tables import DOCUMENT_SCHEMA
from beaconframe.runtime import create_local_df

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from".split(),
    "fr": "de la le et les des en un du une que pour est par qui dans avec sur pas au".split(),
}
# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMN_NAMES = """
    key key_ size taken target range tie group document fingerprint component_id root leader kept verdict n_words
    blob findings version words hashes window items hit_words start length score label is_target section part
    n_tokens origin _salt _hash _slot
""".split()
# Fragments that are known to cause problems for tokenizers and splitters.
EDGE_CASE_FRAGMENTS = (
    *" \t\n\r\v\f\x00\x1c\x85\xa0\u1680\u180e\u2003\u2028\u200b\u3000\ufeff",
    *"aAz.,'s1é\u0301ßİΣσ中🙂#|<>",
    *("  ", "'ll", "the", " word", "<|endoftext|>", "<|startoftext|>"),
)
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
).map("".join)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(seed: int, num_words: int = 120, lang: str = "en") -> str:
    """Generate sentences of about one third Zipf-distributed common words and two thirds pseudowords."""
    rng = random.Random(seed)
    common_words = COMMON_WORDS[lang]
    words = [
        (
            rng.choices(
                common_words, [1 / rank for rank in range(1, len(common_words) + 1)]
            )[0]
            if rng.random() < 1 / 3
            else "".join(
                rng.choices(
                    ("ba", "ren", "tho", "li", "quel", "mi", "sto", "ver", "né"),
                    k=rng.randint(1, 3),
                )
            )
        )
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_DOCUMENTS = [
    document(-1, None, None, None),
    document(-2, ""),
    document(-3, " \t\r\n\v\f"),
    document(-4, "One"),
    document(
        -5,
        "Naïve ÉTÉ\u00a0中文 🙂 e\u0301\x00 <|endoftext|>\r\nΟΔΟΣ.\r\nΟΔΟΣ.\r\n",
        "el",
        "Émoji",
    ),
    document(-6, generate_prose(6)),
    document(-6, generate_prose(6)),
    document(-6, generate_prose(60)),
    document(None, generate_prose(7), source=None),
    document(2**63 - 1, generate_prose(8, 30_000)),
    document(-(2**63), "x" * 50_000),
]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return with_colliding_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA).coalesce(2)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit("extra")))


def own_columns(docs: DataFrame) -> list[tuple]:
    """Assert that the colliding columns are unchanged, then return the rows without them."""
    assert docs.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *COLLIDING_COLUMN_NAMES,
    ]
    rows = docs.collect()
    assert all(set(row[5:]) == {"extra"} for row in rows)
    return [tuple(row[:5]) for row in rows]
