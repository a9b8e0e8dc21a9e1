"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

_SYLLABLES = "ka lo mi ren tus ve an or is el dra pon qui zu bä ño".split()

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "block score key row digest text_hash n_words spans base kept features group piece lot start"
    " length ids node size copy sequence_id offset term count unwanted_doc_id copies fold rank"
).split()

EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r "),
    (9004, "one"),
    (-(2**63), "\x00 nul \U0001f600 wide\u00a0space \u2028 \ufeffmark İstanbul ΟΔΟΣ"),
    (
        9005,
        "the same row is delivered twice and it is long enough to hold a whole window of words",
    ),
    (
        9005,
        "the same row is delivered twice and it is long enough to hold a whole window of words",
    ),
    (
        9005,
        "the same id once more with another text that is long enough to hold a window of words",
    ),
    (
        None,
        "the same row is delivered twice and it is long enough to hold a whole window of words",
    ),
    (
        None,
        "a row that has no id at all and that is long enough to hold a window of its own",
    ),
    (None, None),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate ``n_words`` synthetic words, grouped into sentences and lines."""
    words = generate_words(seed, n_words)
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def edited(text: str, seed: int, n_edits: int) -> str:
    """Return a near-duplicate of the text with randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def generate_low_quality_text(seed: int, n_words: int) -> str:
    """Generate deliberately corrupted test text, using one of three patterns chosen by the seed."""
    words = generate_words(seed, n_words)
    if seed % 3 == 0:
        return " ".join(f"{word}$$$" for word in words)
    return (
        " ".join(words).upper().replace(" ", "!! ")
        if seed % 3 == 1
        else " | ".join(words)
    )


def generate_overlapping_rows(seed: int) -> list[Row]:
    """Generate originals, exact and near-duplicates, periodic texts and edge cases.

    About a third of the rows share a common passage.
    """
    rng = random.Random(seed)
    texts = [generate_prose(seed * 1000 + i, rng.randint(3, 150)) for i in range(40)]
    texts += [rng.choice(texts) for _ in range(10)]
    texts += [edited(rng.choice(texts), i, rng.randint(1, 6)) for i in range(25)]
    texts += [
        f"{generate_prose(7000 + i, i)} {generate_prose(1, 30)} {generate_prose(8000 + i, 5)}"
        for i in range(40)
    ]
    texts += [
        "a" * 49,
        "a" * 50,
        "a" * 400,
        "ab " * 90,
        "x ab" * 3 + " ab" * 40,
        "é" * 30,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def documents(
    spark: SparkSession, rows: Sequence[Row], **extra_columns: Sequence
) -> DataFrame:
    """Build a documents DataFrame, adding columns whose names collide with operator columns."""
    data = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **dict.fromkeys(
            CONFLICTING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
        ),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(data)).coalesce(3)


def is_earlier(doc_id: int | None, other_id: int | None) -> bool:
    return doc_id is not None and (other_id is None or doc_id < other_id)


def sort_rows(rows: DataFrame | Sequence[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = zip(*rows.toArrow().to_pydict().values(), strict=True)
    return sorted(map(tuple, rows), key=repr)
