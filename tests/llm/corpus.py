"""Small test corpora. All text is synthetic."""

import random
import re

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

SYLLABLES = {
    "xa": "ka ta ra mi no su ki ho".split(),
    "xb": "sch ber ung lich ge keit ü ach".split(),
    "xc": "про ст ов ни ка ле".split(),
}

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = """row key count score words lines line page site host blocks block found spans rank draw bucket origin
    weight position slot fingerprint label margin n_words kept dropped measures lang_pred _place""".split()


def generate_text(seed, num_words=80, lang="xa"):
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_rows(texts, lang="xa", source="site"):
    return [
        (doc_id, text, lang, source, text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]


def make_documents_df(rows):
    return create_df(DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(docs_df):
    return docs_df.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS `odd.name`",
    )


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def blank_separated(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "a a a a a a a a a a a a",
    "123 #*$ <|>",
    "ÉCOLE école \N{KELVIN SIGN} k İ \N{GRINNING FACE} e\N{COMBINING ACUTE ACCENT}",
    "no\N{NO-BREAK SPACE}break nul\x00byte \x1c \N{LINE SEPARATOR}",
    "same line\r\nsame line\nsame line\n \n \nSame line",
    # Longer than the chunk that a task processes at a time.
    generate_text("long", 200_000),
]

EDGE_CASE_ROWS = [
    *make_rows(EDGE_CASE_TEXTS),
    *[(-(2**63), generate_text("repeated"), "xa", "site", 1)] * 3,
    (2**63 - 1, generate_text("bare"), None, None, None),
    (77, generate_text("first of one id"), "xa", "site", 1),
    (77, generate_text("second of one id"), "xa", "", 1),
    (None, generate_text("first without id"), "xa", "site", 1),
    (None, generate_text("second without id"), "xa", None, 1),
    (None, None, None, None, None),
]
