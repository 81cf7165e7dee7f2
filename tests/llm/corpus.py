"""Small test corpora. All texts, insults and license lines are synthetic."""

import random

from pyspark.sql.functions import create_map, lit

from heliofit.sources.tables import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "en": "th he in er an st ou",
    "de": "sch ei ung ü ß ge keit",
    "fr": "eau é que oi ç le",
}
FOOTERS = ["Released under the MIT License.", " RELEASED under the MIT license.\r"]
INSULTS = ["dolt", "numbskull", "ninny"]

# The operators' output and intermediate column names, some with different casing.
CONFLICTING_COLUMN_NAMES = (
    "row found Score n_lines n_words detections token_ids decoded shard SLOT language key size "
    "content range run head digest root node component_id copy_of kept label partition index "
    "place original given draw copies source_key position signature _salt"
).split()


def generate_text(seed, n_words=60, lang="en"):
    """Generate random words, ten per line; different seeds share no lines or shingles."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 10]) for start in range(0, n_words, 10)
    )


def apply_random_edits(text, seed, n_edits):
    """Randomly replace, delete or insert words in the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        replacement = [f"edit{rng.randrange(9)}"] * rng.randint(0, 1)
        words[index : index + rng.randint(0, 1)] = replacement
    return " ".join(words)


def make_edge_case_rows():
    """Build typical documents plus at least one example of each edge case."""
    languages = list(SYLLABLES)
    rows = []
    for doc_id in range(120):
        lang = languages[doc_id % 3]
        text = generate_text(doc_id, 30 + doc_id, lang)
        if is_toxic(doc_id):
            text += f" {INSULTS[doc_id % 3]} {INSULTS[doc_id // 7 % 3].upper()}!"
        if doc_id % 5 == 0:
            text += "\n" + FOOTERS[doc_id % 2]
        rows.append((doc_id, text, lang, "hot" if doc_id % 2 else f"site {doc_id % 8}"))
    return rows + [
        (200, None, "en", "hot"),
        (201, "", None, None),
        (202, " \t\n\x0b\x0c\r\n", "fr", "Émile"),
        (203, "12 + 3 = 15", "en", ""),
        (204, generate_text("long", 30_000), "en", None),
        (205, apply_random_edits(generate_text("long", 30_000), 0, 20), None, "hot"),
        (206, "İ ǅ K K\x00 \x85 \U0001f600 中文 CC-BY-NC", "en", "\U0001f600"),
        (207, "  " + rows[1][1].replace(" ", "\t"), "de", "～"),
        (208, rows[2][1].upper(), "fr", "hot"),
        (-(2**63), rows[3][1], "en", "hot"),
        (2**63 - 1, "x" * 20_000, None, "hot"),
        (None, rows[4][1], "de", "hot"),
        (None, generate_text("no id"), "en", "hot"),
        (None, None, None, None),
        (6, generate_text("same id"), "en", "site 6"),
        rows[8],
        rows[8],
    ]


def is_toxic(doc_id):
    return doc_id % 7 == 0


def documents(spark, rows):
    """Create a documents DataFrame; ``lang`` and ``source`` default to null if omitted."""
    return create_local_df(spark, [(*row, None, None)[:4] for row in rows], SCHEMA)


def add_conflicting_columns(docs):
    """Add columns that collide with the operators' own, plus edge-case names and types."""
    extra_columns = {name: lit("given") for name in CONFLICTING_COLUMN_NAMES}
    return docs.withColumns(
        {**extra_columns, "a.b`c": lit(1), "tags": create_map(lit(1), lit(2))}
    )


def sort_rows(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
