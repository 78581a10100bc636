"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa

from swipelens.llm.corpus import DOCUMENT_TYPES

SCHEMA = pa.schema(
    (name, pa.int64() if dtype == "bigint" else pa.string())
    for name, dtype in DOCUMENT_TYPES.items()
)

# Partially overlapping syllable sets for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ta to na ma shi ra".split(),
    "bb": "der sch ung ein lich ber na ßen".split(),
    "cc": "ción la que ño os ra ma dé".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "12345 !!! ###",
    "\n\nTwo  WORDS\n",
    "no break here \x1c \x85 \x00 end",
    "İstanbul ÉCOLE école ſ K 𝒳 😀 支付 é",
    "x" * 70_000,
    "again and " * 30_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").encode().lower().decode())


def generate_text(rng, num_words, lang="aa"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(texts, **columns):
    """Build one row per text with IDs starting at 0, cycling through each list in ``columns``."""
    return [
        {
            "doc_id": n,
            "text": text,
            "lang": None,
            "source": "web",
            "n_chars": len(text or ""),
        }
        | {name: values[n % len(values)] for name, values in columns.items()}
        for n, text in enumerate(texts)
    ]


def generate_multilingual_documents(num_docs, num_words=60, seed=0):
    rng = random.Random(seed)
    languages = list(SYLLABLES)
    texts = [
        generate_text(rng, num_words, languages[n % len(languages)])
        for n in range(num_docs)
    ]
    return documents(texts, lang=languages)


def create_documents_df(spark, rows, num_partitions=3):
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(
        num_partitions
    )


def create_df_with_conflicting_columns(df, *column_names):
    """Add columns whose names collide with an operator's output and intermediate columns."""
    extra_cols = dict.fromkeys(
        [*column_names, "row", "digest", "node", "_partition", "_slice", "odd.name"]
    )
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_cols))
