"""Small test corpora built entirely from synthetic text."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "en": "th er an ing wh ea st ly nd ou".split(),
    "de": "sch ung keit ei ü pf ich zu ge tz".split(),
    "fr": "eau é oi que ç è ment ier aux ê".split(),
}
SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    | {"source": pa.string(), "n_chars": pa.int64()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "row row_key name fingerprint root host path slice kept leaks guess score rule verdict token "
    "page piece length ids digest shard payload label a.b"
).split()


def generate_text(seed, num_words, lang="en"):
    """Generate synthetic text that shares no long passage with the text of any other seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def to_arrow(table_name, rows):
    """Convert tuples to an Arrow table with the schema of `table_name`. Omitted columns are null."""
    columns = SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def with_clashing_columns(table):
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return table


def write_corpus(folder, **rows):
    """Write all four tables with clashing columns added. Omitted tables are written empty."""
    for name in SCHEMAS:
        table = with_clashing_columns(to_arrow(name, rows.get(name, [])))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_documents():
    """Return document rows that cover edge cases.

    Includes nulls in every column, empty, blank and very long texts, and duplicate IDs and rows.
    """
    return [
        (901, None, "en", "odd"),
        (902, "", None, None),
        (903, " \t\r\n\x0b\x0c ", "en", ""),
        (904, "Word", "en", "odd"),
        (905, "12 + 34 = 46 !", "de", "odd"),
        (906, "ÉCOLE Straße 日本語 🙂 a\x00b \x1c İ\n\nlast  line ", None, "odd"),
        (907, generate_text(907, 60_000), "en", "odd"),
        (908, generate_text(908, 60), "en", "odd"),
        (908, generate_text(908, 60), "en", "odd"),
        (909, generate_text(9091, 60), "en", None),
        (909, generate_text(9092, 60), "en", "odd"),
        (None, generate_text(9101, 60), "en", "odd"),
        (None, generate_text(9102, 60), None, "odd"),
        (None, None, None, None),
    ]
