"""Language identification by cross-parsing, following Ziv and Merhav (1993).

Each language has a reference text, stored as a suffix automaton. A document is greedily parsed into
the longest phrases that occur in the reference. The closer the language, the longer the matches and
the fewer the phrases. Encoding a phrase costs the logarithm of the reference's size, which makes
references of different sizes comparable. The language with the lowest cost per byte is predicted.

Texts are compared as lowercase UTF-8, with everything between words collapsed to a single space.

Edge cases: text that is null or has no letters is `UNDETERMINED` with score 0, as is all text if
the model has no languages. Training ignores rows without a language label or without letters. Ties
go to the language that sorts first. Rows are processed independently, so null ids and duplicate
rows are preserved. Empty input produces an empty result.
"""

from __future__ import annotations

import pickle
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feetrace.llm.rows import wrap_rows
from feetrace.llm.suffix_automaton import SuffixAutomaton
from feetrace.llm.text import sanitize_text
from feetrace.llm.workers import map_texts, ship_library

UNDETERMINED = "und"

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, familiarity double, bits_per_byte double"
)


@dataclass(frozen=True)
class ReferenceSampleConfig:
    """Training sample limits: documents per language and characters per excerpt.

    Exceeding `max_languages` is an error, since every executor holds every reference.
    """

    documents: int = 400
    excerpt_characters: int = 400
    max_languages: int = 250


def normalize_text(text: str) -> bytes:
    """Encode `text` as lowercase words surrounded by single spaces; empty if it has no letters."""
    words = _WORD.findall(text.lower())
    return " ".join(["", *words, ""]).encode() if words else b""


@dataclass(frozen=True)
class LanguageModel:
    """A language ID model with one reference automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    def phrases(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the number of phrases needed to parse each text, indexed by `[language, text]`."""
        sizes = np.array([len(text) for text in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        return np.stack(
            [
                automaton.count_phrases(data, sizes)
                for automaton in self.automata.values()
            ]
        )

    def guess(self, texts: Sequence[str]) -> pa.Array:
        """Predict each text's language, with a confidence score and cross-entropy.

        The score is the top softmax probability over the normalised phrase counts, multiplied by
        `familiarity`, the fraction of bytes that continue a phrase. It is therefore low both for
        ambiguous predictions and for scripts absent from every reference.
        """
        normalized = [normalize_text(text) if self.automata else b"" for text in texts]
        sizes = np.array([len(text) for text in normalized])
        non_empty = np.flatnonzero(sizes)
        labels = np.full(len(texts), UNDETERMINED, object)
        top_probs, familiarity, entropies = np.zeros((3, len(texts)))
        if len(non_empty):
            phrase_counts = self.phrases(normalized)[:, non_empty]
            # A phrase is encoded as either an offset into the reference or a literal byte.
            bits_per_phrase = np.log2(
                [[automaton.size + 256] for automaton in self.automata.values()]
            )
            bits = phrase_counts * bits_per_phrase
            best = bits.argmin(axis=0)
            min_bits = bits.min(axis=0)
            top_probs[non_empty] = 1 / np.exp(
                (min_bits - bits) / bits_per_phrase.max()
            ).sum(axis=0)
            labels[non_empty] = np.array(list(self.automata), object)[best]
            familiarity[non_empty] = (
                1 - phrase_counts[best, np.arange(len(non_empty))] / sizes[non_empty]
            )
            entropies[non_empty] = min_bits / sizes[non_empty]
        return pa.record_batch(
            {
                "lang_pred": pa.array(labels, pa.string()),
                "score": top_probs * familiarity,
                "familiarity": familiarity,
                "bits_per_byte": pa.array(entropies, mask=sizes == 0),
            }
        ).to_struct_array()


def train_language_id_model(
    docs: DataFrame, config: ReferenceSampleConfig = ReferenceSampleConfig()
) -> LanguageModel:
    """Build a reference for every `lang` in `docs` from a hash-based sample of documents.

    Each language is downsampled to about twice `config.documents` before documents are shuffled.
    """
    ship_library(docs.sparkSession)
    text, lang = sanitize_text(), F.col("lang")
    excerpt = F.regexp_extract(
        text, rf"(?s)\p{{L}}.{{0,{config.excerpt_characters - 1}}}", 0
    )
    labelled = docs.filter(lang.isNotNull() & text.rlike(r"\p{L}")).select(
        lang.cast("string"),
        excerpt.alias("excerpt"),
        F.xxhash64("doc_id", text).alias("draw"),
    )
    doc_counts = dict(labelled.groupBy(lang).count().take(config.max_languages + 1))
    if len(doc_counts) > config.max_languages:
        raise ValueError(f"the documents have over {config.max_languages} languages")
    doc_count_map = F.map_from_arrays(
        F.lit(list(doc_counts)), F.lit(list(doc_counts.values()))
    ).cast("map<string, long>")
    automata = (
        labelled.filter(F.pmod("draw", doc_count_map[lang]) < 2 * config.documents + 10)
        .withColumn(
            "place", F.row_number().over(Window.partitionBy(lang).orderBy("draw"))
        )
        .filter(F.col("place") <= config.documents)
        .groupBy(lang)
        .applyInArrow(_build_language_automaton, "lang string, automaton binary")
    )
    return LanguageModel(
        {name: pickle.loads(pickled) for name, pickled in sorted(automata.collect())}
    )


def _build_language_automaton(excerpts: pa.Table) -> pa.Table:
    unique_excerpts = sorted(set(excerpts["excerpt"].to_pylist()))
    automaton = SuffixAutomaton(normalize_text(" ".join(unique_excerpts)))
    return pa.table(
        {"lang": excerpts["lang"][:1], "automaton": [pickle.dumps(automaton)]}
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id` and the `LanguageModel.guess` prediction fields for each row of `docs`."""
    prediction = _predict_language(docs.sparkSession, sanitize_text(), model)
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_familiarity: float = 0.3,
) -> DataFrame:
    """Return the rows of `docs` identified as one of `languages` (default: any in the model).

    The threshold applies to familiarity, so text that is ambiguous between two languages is kept
    and text unlike any reference is dropped. If the model is empty and `languages` is not set, only
    text without letters is dropped.
    """
    if not model.automata and languages is None:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    allowed_languages = set(model.automata if languages is None else languages) - {
        UNDETERMINED
    }
    return (
        wrap_rows(docs)
        .withColumn("guess", _predict_language(docs.sparkSession, F.col("text"), model))
        .filter(F.col("guess.lang_pred").isin(sorted(allowed_languages)))
        .filter(F.col("guess.familiarity") >= min_familiarity)
        .select("row.*")
    )


def _predict_language(
    spark: SparkSession, text: Column, model: LanguageModel
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return map_texts(
        spark,
        text,
        lambda batch: broadcast_model.value.guess(batch.to_pylist()),
        _PREDICTION_SCHEMA,
        8 << 20,
    )
