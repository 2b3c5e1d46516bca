"""Small synthetic corpora for the tests."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

# Output and intermediate column names of the operators, used to test collisions with input columns.
CLASHING_NAMES = (
    "row",
    "key",
    "count",
    "hash",
    "left",
    "label",
    "digest",
    "spans",
    "repeats",
    "places",
    "copy",
    "first",
    "group",
    "block",
    "shard",
    "items",
    "window",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "\t\x0b\x0c\r",
    "a",
    "A b",
    "a B",
    "12 345 !!",
    "  two  spaces   and more    ",
    " " * 40 + "indented",
    "Élan ÉLAN élan İstanbul STRAẞE",
    "no\u00a0break\u2003spaces\u2028here\x85and\x1cthere",
    "日本語のテキスト 😀😀 👩‍👩‍👧 e\u0301 \ufffd",
    "nul\x00bytes\x00 inside\x00",
    "<s> </s> <unk> <0x41> specials",
    "windows\r\nline\r\nends;\r\n",
    "# * $ % & | < > #$ a|b",
    "same line\nsame line\n\n \nsame line \nother\nother",
    "one two three one two three four one two",
    "x" * 300,
]


def generate_text(seed: int, num_words: int, line_words: int = 12) -> str:
    """Generate deterministic lines of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ten",
        "ra",
        "su",
        "ver",
        "do",
        "né",
        "pi",
        "an",
        "th",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3])))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, num_words, line_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build edge cases: unusual, long and (near-)duplicate texts, duplicate rows and ids, and null ids."""
    base_text = generate_text(1, 400)
    passage = generate_text(2, 120)
    texts = [
        *EDGE_CASE_TEXTS,
        base_text,
        base_text,
        base_text.replace("\n", " extra\n", 1),
        f"{generate_text(3, 60)}\n{passage}\n{generate_text(4, 60)}",
        f"{passage}\n{generate_text(5, 36)}",
        generate_text(6, 60_000),
        "x" * 400,
    ]
    rows = list(enumerate(texts, start=-3))
    duplicate_row = (100, generate_text(7, 80))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (100, passage),
        (None, base_text),
        (None, generate_text(8, 70)),
        (None, None),
    ]


def create_documents_df(spark, rows, schema: str = DOCUMENT_SCHEMA):
    return spark.createDataFrame(list(rows), schema)


def sort_rows(rows) -> list:
    """Return the rows as a sorted list of tuples for order-independent comparison."""
    return sorted((tuple(row) for row in rows), key=repr)
