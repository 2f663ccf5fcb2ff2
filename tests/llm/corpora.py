"""Synthetic test corpora and pure-Python reference implementations for validating the operators."""

import re
from itertools import combinations
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyline.llm.tables import SCHEMAS

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ta to na ni mo ra shi".split(),
    "bb": "schü berg ung en lich ver ö keit zu".split(),
    "cc": "при ост ен ва ло ний то ка".split(),
}
# Every column name the operators create. These are added to the inputs to test for name collisions.
COLLIDING_COLUMN_NAMES = """
    id row doc size bin open load offset length piece start ids unit lot rank score digest kind serial found known
    copies rate target words places lang_pred component_id n_links sequence_id held_out pii_spans vector _key _block
""".split()
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<float>": pa.list_(pa.float32()),
}


def generate_text(rng: Random, n_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = generate_text(rng, rng.randint(0, 1)).split()
    return " ".join(words)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build the edge-case corpus tables.

    They cover nulls in every column, empty, blank and very long texts, duplicate rows and IDs, and invalid vectors.
    """
    rng = Random(1)
    texts = [(generate_text(rng, 60, lang), lang) for lang in ("aa", "bb") * 15]
    texts += [
        (None, "aa"),
        ("", None),
        (" \t\n", "bb"),
        ("12 34 ?!", "aa"),
        ("\0😀﻿", None),
        texts[0],
    ]
    texts += [(generate_text(rng, 60_000), "aa"), ("x" * 5000, None)]
    docs = [
        (n, text, lang, [None, "web", "Books"][n % 3], text and len(text) or None)
        for n, (text, lang) in enumerate(texts)
    ]
    docs += [
        docs[1],
        docs[1],
        (2, generate_text(rng, 30), "aa", "web", 0),
        (None, generate_text(rng, 30), "aa", "web", 0),
        (None,) * 5,
    ]
    embeddings = [
        (n * 50, [rng.gauss(0, 1) for _ in range(8)], n % 2) for n in range(30)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [1.0] * 3,
        *([value] + [1.0] * 7 for value in (None, float("nan"), float("-inf"))),
    ]
    return {
        "documents": docs,
        "labels": [(n, 1, int(n % 5 == 0)) for n in range(34)]
        + [(0, 0, 0), (3, None, None), (None, 1, 1), (999, 1, 1)],
        "embeddings": [*embeddings, embeddings[2], (None, embeddings[0][1], None)]
        + [(2000 + 100 * n, v, 0) for n, v in enumerate(invalid_vectors)],
    }


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every corpus table as Parquet with the colliding columns added, and return the directory path."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        fields = [field.split() for field in schema.split(", ")]
        columns = {
            column: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (column, dtype) in enumerate(fields)
        }
        colliding_columns = {
            column: pa.array(["clash"] * len(rows), pa.string())
            for column in COLLIDING_COLUMN_NAMES
        }
        pq.write_table(
            pa.table(columns | colliding_columns), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def sql(data_dir: str, statement: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(statement).fetchall()


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def find_connected_components(
    items: dict[int, object], are_linked
) -> dict[int, tuple[int, int]]:
    """Compare all pairs and map each ID to its component ID (the smallest reachable ID) and degree."""
    neighbours = {key: set() for key in items}
    for a, b in combinations(items, 2):
        if are_linked(items[a], items[b]):
            neighbours[a].add(b)
            neighbours[b].add(a)
    component_ids = {}
    for root in sorted(items):
        stack = [root]
        while stack:
            if (key := stack.pop()) not in component_ids:
                component_ids[key] = root
                stack += neighbours[key]
    return {key: (component_ids[key], len(neighbours[key])) for key in items}
