"""Test document generators. All languages, vocabularies and toxic words are synthetic."""

import random

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = {
    "north": "ka ri to mu sen hal vik or da lu".split(),
    "south": "é pe lo ña cho bi gua ez fa qui".split(),
    "east": "ко ли жа ту бер ни сма ю во ги".split(),
}
LANGUAGES = tuple(_SYLLABLES)
TOXIC_WORDS = ("zwork", "grubnix", "plonkwit")

# Texts every operator must handle: null, empty, blank, very short, special characters, very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "12 34 !!",
    "🐾 🐾\x00 \xa0x\u2003y\x85 \u3000 z\x1c",
    "it's  they'll\n\n we've   'S. é. x,, ..a.  ",
    "<|endoftext|> 漢字 ٣٤",
    "a" * 20_001,
    " ".join(f"w{i % 9973}" for i in range(40_000)),
]


def prose(seed, words=80, lang="north"):
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(f"{seed} {lang}")
    tokens = [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(words)
    ]
    sentences = (" ".join(tokens[start : start + 10]) for start in range(0, words, 10))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def inject_toxic_words(text, seed=0):
    """Insert three toxic words at random positions in the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(3):
        words.insert(rng.randint(0, len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def documents(spark, rows):
    """Create a documents DataFrame from texts or dicts of column overrides. IDs start at 0."""
    records = []
    for doc_id, row in enumerate(rows):
        overrides = row if isinstance(row, dict) else {"text": row}
        row = {
            "doc_id": doc_id,
            "text": None,
            "lang": "north",
            "source": "web",
            **overrides,
        }
        records.append((*row.values(), row["text"] and len(row["text"]) or None))
    return create_df(spark, DOCUMENT_SCHEMA, records).repartition(3)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those an operator creates."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))
