"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "no break　wide\x1c\x85 space",
    "﻿😀 É é \x00 語",
]

_SYLLABLES = "ka lo mi ren tu sa vé ör an the ol qui".split()
_COMMON_WORDS = "the of and to in a is".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words):
    """Generate synthetic sentences of common and rare words, with occasional line breaks."""
    rng = random.Random(seed)
    parts = []
    for _ in range(num_words):
        word = (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0])
    return "".join(parts).strip()


def replace_words(text, num_replacements, seed):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_repetitive_texts():
    """Return texts keyed by unsorted ID: exact and near duplicates, shared passages, periodic runs and edge cases."""
    passage = generate_text(1, 60)
    line = generate_text(2, 12)
    original = generate_text(3, 400)
    texts = [
        original,
        original,
        *(replace_words(original, 6, seed) for seed in range(4)),
    ]
    texts += [
        f"{generate_text(100 + n, n)} {passage} {generate_text(200 + n, 25)}"
        for n in range(60)
    ]
    texts += [
        f"{generate_text(300 + n, 30)}\n{line}\n{generate_text(400 + n % 50, 30)}"
        for n in range(80)
    ]
    texts += [
        "a" * 99,
        "b" * 100,
        "c" * 101,
        "ab" * 400,
        "x " * 19,
        "y " * 20,
        "z " * 21,
        "u v w " * 100,
        "é" * 300,
    ]
    texts += [
        f"{generate_text(4, 40)} {generate_text(5, 9)} {generate_text(4, 40)}",
        passage.replace(" ", " \t"),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    # Two halves in adjacent rows, then their concatenation, which must not match across the document boundary.
    texts += [
        generate_text(6, 12),
        generate_text(7, 12),
        generate_text(6, 12) + generate_text(7, 12),
        f"{generate_text(6, 12)} {generate_text(7, 12)}",
    ]
    doc_ids = random.Random(0).sample(range(-50, 950), len(texts) - 2) + [
        2**62,
        -(2**62),
    ]
    return dict(zip(doc_ids, texts))


def make_document_table(texts, get_source=lambda doc_id: "web"):
    """Build the ``documents`` table from a dict of texts by ID, or from ``(doc_id, text)`` pairs to allow duplicate IDs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [
        (doc_id, text, "en", get_source(doc_id), None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return make_arrow_table(rows, DOCUMENT_SCHEMA)


def documents(spark, texts, get_source=lambda doc_id: "web"):
    return spark.createDataFrame(make_document_table(texts, get_source)).repartition(3)


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_corpus(folder, document_table, labels=(), pages=()):
    """Write the documents, labels and pages tables to ``folder`` as Parquet and return its path."""
    tables = {
        "documents": document_table,
        "labels": make_arrow_table(labels, LABEL_SCHEMA),
        "pages": make_arrow_table(pages, PAGE_SCHEMA),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_labelled_texts(num_docs):
    """Return ``(text, is_good, is_toxic)`` keyed by document ID. The low-quality text and insults are synthetic."""
    rng, labelled_texts = random.Random(9), {}
    corruptions = [
        lambda words: " ".join(
            word + rng.choice(["###", "$$$", "%%%"]) for word in words
        ),
        lambda words: " | ".join(words),
        lambda words: " ".join(word.upper() + "!!" for word in words),
        lambda words: " ".join(word for word in words[:6] for _ in range(20)),
    ]
    for doc_id in range(num_docs):
        text = generate_text(doc_id, rng.randint(60, 300))
        is_good = rng.random() > 0.15
        is_toxic = rng.random() < 0.1
        if not is_good:
            text = rng.choice(corruptions)(text.split())
        if is_toxic:
            text += f" {rng.choice(['nincompoop', 'Blockhead!'])}"
        labelled_texts[doc_id] = (text, is_good, is_toxic)
    return labelled_texts


def collect_by_id(df, key_col="doc_id"):
    """Collect a DataFrame into a dict of rows keyed by ``key_col``, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {row[key_col]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
