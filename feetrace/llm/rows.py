"""Row keys and deterministic sampling for tables with null or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feetrace.llm.text import sanitize_text


def wrap_rows(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Wrap each document in a `row` struct, alongside a non-null `text` and `extra_columns`.

    Temporary columns can be added safely; `select("row.*")` restores the original documents.
    """
    return docs.select(
        F.struct("*").alias("row"), sanitize_text().alias("text"), *extra_columns
    )


def row_key(docs: DataFrame) -> Column:
    """Build a key shared only by identical rows. It sorts by `doc_id`, with nulls last."""
    columns = (F.col("`" + name.replace("`", "``") + "`") for name in docs.columns)
    digest = F.xxhash64(
        *(part for col in columns for part in (col.isNull(), col.cast("string")))
    )
    key = F.struct(F.isnull("doc_id"), F.zeroifnull("doc_id"), digest)
    # Match the type of a stored key so that joining with one preserves the rows' partitioning.
    return key.cast("struct<unnamed: boolean, id: long, digest: long>").alias("row_key")


def bounded_sample(df: DataFrame, max_rows: int, *key_columns: str) -> DataFrame:
    """Sample at most `max_rows` rows deterministically, using a hash of `key_columns`.

    Rows are filtered before sorting, so the final sort task receives about twice `max_rows` rows
    regardless of the number of partitions.
    """
    key_hash = F.xxhash64(*key_columns)
    return (
        df.filter(F.pmod(key_hash, F.lit(df.count() + 1)) <= 2 * max_rows)
        .orderBy(key_hash)
        .limit(max_rows)
    )
