"""Compression-based language identification: pick the language whose PPM model encodes a text in the fewest bits."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.llm.arrays import RaggedArray
from flagfall.llm.ppm import MAX_ORDER, ContextTree, extract_ngrams
from flagfall.llm.tasks import apply_to_texts, map_batches, rebatch_by_text_size
from flagfall.operators.joins import measured
from flagfall.workspace import checkpoint

UNDETERMINED = "und"

_PREDICTION_TYPE = "struct<lang_pred: string, score: double, bits_per_byte: double>"

# Each distinct n-gram is scored once per batch, so larger batches are faster but use more memory.
_BATCH_BYTES = 1 << 20

# Each additional stratum increases the sample size by about 4%.
_STRATA_PER_DOUBLING = 16


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one static context tree per entry in ``languages``, sorted alphabetically."""

    order: int
    languages: tuple[str, ...]
    trees: Broadcast

    @classmethod
    def fit(
        cls, labelled: DataFrame, order: int = 3, sample_bytes: int = 32 << 20
    ) -> LanguageModel:
        """Train on rows that have both ``text`` and ``lang``, using contexts of up to ``order`` bytes.

        ``sample_bytes`` limits the training data and therefore the size of the broadcast model. Each language gets an
        equal quota of whole texts sampled by hash, and the last stratum may exceed it by a few percent or one text.
        Texts are deduplicated and ids are ignored. If there are no usable rows, the model has no languages.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be between 0 and {MAX_ORDER}")
        partial_counts = map_batches(
            _stratified_sample(labelled, sample_bytes),
            functools.partial(_count_ngrams, order),
            "lang string, gram long, n long",
        )
        counts = (
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
        )
        languages = tuple(sorted(pc.unique(counts["lang"]).to_pylist()))
        counts_by_language = (
            counts.filter(pc.equal(counts["lang"], language)) for language in languages
        )
        trees = [
            ContextTree.from_counts(
                table["gram"].to_numpy(), table["n"].to_numpy(), order
            )
            for table in counts_by_language
        ]
        return cls(
            order, languages, labelled.sparkSession.sparkContext.broadcast(trees)
        )

    def prediction(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, its posterior probability ``score`` and its encoded ``bits_per_byte``.

        The full text is the only feature. Ties are broken alphabetically. If the text is null or has no letters, or
        the model has no languages, the result is ``und`` with a score of 0 and null ``bits_per_byte``.
        """
        return apply_to_texts(
            self._predict,
            _PREDICTION_TYPE,
            F.when(_has_letter(text), text),
            _BATCH_BYTES,
        )

    def code_lengths(self, texts: RaggedArray) -> np.ndarray:
        """Return the code length in bits for each text and language. Texts must be non-empty."""
        encoded = pc.dictionary_encode(pa.array(extract_ngrams(texts, self.order)))
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        per_byte_bits = (
            tree.code_lengths(unique_ngrams).take(indices) for tree in self.trees.value
        )
        return np.column_stack(
            [np.add.reduceat(bits, texts.offsets[:-1]) for bits in per_byte_bits]
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        is_scorable = texts.is_valid().to_numpy(zero_copy_only=False) & bool(
            self.languages
        )
        best_index = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        if is_scorable.any():
            valid_texts = RaggedArray.of(texts.drop_null())
            bits = self.code_lengths(valid_texts)
            min_bits = bits.min(axis=1)
            best_index[is_scorable] = bits.argmin(axis=1)
            score[is_scorable] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[is_scorable] = min_bits / valid_texts.lengths
        columns = [
            pa.array([*self.languages, UNDETERMINED]).take(best_index),
            score,
            pa.array(bits_per_byte, mask=~is_scorable),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte"]
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and prediction. Null and duplicate ids are allowed; other columns are ignored."""
    return docs.select("doc_id", model.prediction(docs["text"]).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the unmodified rows that score at least ``min_score`` and compress to at most ``max_bits_per_byte``.

    A text that even the best language model encodes to more than its raw size is not in any known language. If the
    model has no languages, there is no basis for rejection, so every text containing a letter is kept.
    """
    if not model.languages:
        return docs.filter(_has_letter(docs["text"]))
    prediction = model.prediction(docs["text"])
    return docs.filter(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _stratified_sample(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1).cast("double") + 1
    stratum = F.floor(F.log2(text_hash) * _STRATA_PER_DOUBLING).alias("stratum")
    valid_rows = labelled.select("lang", "text", stratum).filter(
        "lang IS NOT NULL AND text != ''"
    )
    text_sizes = valid_rows.select(
        "lang", "stratum", F.xxhash64("text"), F.octet_length("text").alias("bytes")
    ).distinct()
    stratum_sizes = checkpoint(
        text_sizes.groupBy("lang", "stratum").agg(F.sum("bytes").alias("bytes"))
    )
    bytes_per_language = sample_bytes / max(
        stratum_sizes.select("lang").distinct().count(), 1
    )
    bytes_before = F.sum("bytes").over(
        Window.partitionBy("lang").orderBy("stratum")
    ) - F.col("bytes")
    sampled_strata = stratum_sizes.withColumn("bytes_before", bytes_before).filter(
        F.col("bytes_before") < bytes_per_language
    )
    return (
        valid_rows.join(measured(sampled_strata), ["lang", "stratum"], "semi")
        .select("lang", "text")
        .distinct()
    )


def _count_ngrams(order: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        for language in pc.unique(batch["lang"]):
            texts = RaggedArray.of(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            ngrams, counts = np.unique(extract_ngrams(texts, order), return_counts=True)
            yield pa.repeat(language, len(ngrams)), ngrams, counts
